"""Independent SQL statements of what the batch jobs return, for DuckDB.

Each statement runs over the source tables registered as views under their own names
(``invoice_lines_s1``, ``invoice_lines_s2``, ``transition_scenarios``) and states a
job's result directly in SQL, with plain window functions and joins. The test-suite
compares every job with its statement. Jobs whose result depends on a seeded hash,
an approximate quantile or a fitted tree model have no statement here.
"""

from __future__ import annotations

_LINE_COLS = (
    "invoice AS invoice_id, stock_code AS item_id, description, CAST(quantity AS DOUBLE) AS quantity, "
    "CAST(invoice_date AS TIMESTAMP) AS event_ts, CAST(price AS DOUBLE) AS price, CAST(customer_id AS BIGINT) AS entity_id, country"
)

_PERIOD = {
    "M": ("CAST(date_trunc('month', event_date) AS DATE)", "strftime({p}, '%Y-%m')"),
    "W": ("CAST(date_trunc('week', event_date) AS DATE)", "strftime({p}, '%Y-%m-%d')"),
}

_RECENCY = {
    "M": "(year(period_start) - year(last_active)) * 12 + month(period_start) - month(last_active)",
    "W": "CAST(floor(date_diff('day', last_active, period_start) / 7) AS INTEGER)",
}

_DORMANCY = {"M": 12, "W": 52}

_LINE_LIST = "invoice_id, item_id, description, quantity, event_ts, price, entity_id, country"


def panel_ctes(
    freq: str = "M",
    lookback: int = 2,
    ratio: float = 0.8,
    log_value: bool = True,
    dormancy: int | None = None,
    excluded: str = "This is a test product.",
) -> str:
    """WITH-clause body: raw, lines, clean, thr, trimmed, snap, dense, panel."""
    start, label = _PERIOD[freq]
    value = "ln(1 + line_value)" if log_value else "line_value"
    return f"""
raw AS (
  SELECT {_LINE_COLS} FROM invoice_lines_s1
  UNION ALL
  SELECT {_LINE_COLS} FROM invoice_lines_s2
),
lines AS (SELECT DISTINCT {_LINE_LIST} FROM raw),
clean AS (
  SELECT {_LINE_LIST},
         CAST(event_ts AS DATE) AS event_date,
         CAST(date_trunc('month', event_ts) AS DATE) AS period_start,
         strftime(event_ts, '%Y-%m') AS period_label,
         quantity * price AS line_value
  FROM lines
  WHERE entity_id IS NOT NULL
    AND (description IS NULL OR description <> '{excluded}')
    AND quantity * price IS NOT NULL AND NOT isnan(quantity * price) AND quantity * price >= 0
),
thr AS (SELECT quantile_cont(line_value, 0.975::DOUBLE) AS threshold FROM clean),
trimmed AS (SELECT clean.*, thr.threshold FROM clean, thr WHERE clean.line_value <= thr.threshold),
fline AS (
  SELECT t.*, {start} AS fp FROM trimmed t
),
snap AS (
  SELECT entity_id, fp AS period_start,
         sum({value}) AS value,
         CAST(sum(quantity) AS DOUBLE) AS quantity,
         CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoices,
         first(country ORDER BY event_ts, invoice_id, item_id, country) FILTER (WHERE country IS NOT NULL) AS country
  FROM fline GROUP BY entity_id, fp
),
snapr AS (
  SELECT entity_id, period_start, {label.format(p="period_start")} AS period_label, value, quantity, invoices,
         CASE WHEN quantity <> 0 THEN value / quantity ELSE 0.0::DOUBLE END AS value_per_unit,
         CASE WHEN invoices <> 0 THEN value / invoices ELSE 0.0::DOUBLE END AS value_per_invoice,
         CASE WHEN invoices <> 0 THEN quantity / invoices ELSE 0.0::DOUBLE END AS units_per_invoice,
         country
  FROM snap
),
periods AS (SELECT DISTINCT period_start FROM snapr),
ents AS (SELECT DISTINCT entity_id FROM snapr),
grid AS (SELECT e.entity_id, p.period_start FROM ents e CROSS JOIN periods p),
dense0 AS (
  SELECT g.entity_id, g.period_start, {label.format(p="g.period_start")} AS period_label,
         coalesce(s.value, 0.0::DOUBLE) AS value, coalesce(s.quantity, 0.0::DOUBLE) AS quantity,
         coalesce(s.invoices, 0) AS invoices, coalesce(s.value_per_unit, 0.0::DOUBLE) AS value_per_unit,
         coalesce(s.value_per_invoice, 0.0::DOUBLE) AS value_per_invoice, coalesce(s.units_per_invoice, 0.0::DOUBLE) AS units_per_invoice,
         s.country AS country0
  FROM grid g LEFT JOIN snapr s ON s.entity_id = g.entity_id AND s.period_start = g.period_start
),
dense AS (
  SELECT * EXCLUDE (country0),
         coalesce(
           last_value(country0 IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(country0 IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY period_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
         ) AS country
  FROM dense0
),
rec AS (
  SELECT *,
         min(CASE WHEN quantity > 0 THEN period_start END) OVER (PARTITION BY entity_id) AS first_active,
         max(CASE WHEN quantity > 0 THEN period_start END) OVER (PARTITION BY entity_id ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_active
  FROM dense
),
rec2 AS (SELECT *, CAST(coalesce({_RECENCY[freq]}, -1) AS INTEGER) AS recency FROM rec),
trail AS (
  SELECT *,
         avg(value) OVER w AS trailing_mean,
         CAST(sum(CASE WHEN quantity > 0 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS trailing_active,
         stddev_samp(value) OVER w AS trailing_stddev
  FROM rec2
  WINDOW w AS (PARTITION BY entity_id ORDER BY period_start ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)
),
st AS (
  SELECT *,
         CASE WHEN quantity > 0 THEN 'active'
              WHEN recency BETWEEN 1 AND {dormancy or _DORMANCY[freq]} THEN 'inactive'
              ELSE 'dormant' END AS state
  FROM trail
),
st2 AS (
  SELECT *,
         CASE state WHEN 'active' THEN 0 WHEN 'dormant' THEN 1 ELSE 2 END AS state_code,
         lead(state) OVER (PARTITION BY entity_id ORDER BY period_start) AS nxt,
         row_number() OVER (PARTITION BY entity_id ORDER BY period_start) AS rn,
         count(*) OVER (PARTITION BY entity_id) AS cnt
  FROM st
),
panel AS (
  SELECT entity_id, period_label, period_start, value, quantity, invoices, value_per_unit, value_per_invoice,
         units_per_invoice, country, first_active, last_active, recency, trailing_mean, trailing_active,
         trailing_stddev, state, state_code,
         coalesce(nxt, state) AS next_state,
         CASE coalesce(nxt, state) WHEN 'active' THEN 0 WHEN 'dormant' THEN 1 ELSE 2 END AS next_state_code,
         nxt IS NOT NULL AS next_observed,
         rn <= floor(cnt * CAST({ratio} AS DOUBLE)) AS is_train
  FROM st2
),
train AS (SELECT * FROM panel WHERE is_train),
test AS (SELECT * FROM panel WHERE NOT is_train)"""


def markov_ctes(h: int = 2) -> str:
    """Transition counts, matrix (one row of nine cells), state averages, and the row of
    P^h for each from-state, as vectors (p0, p1, p2)."""
    return f"""
codes AS (SELECT * FROM (VALUES (0), (1), (2)) v(c)),
tgrid AS (SELECT a.c AS from_state, b.c AS to_state FROM codes a CROSS JOIN codes b),
tcounts AS (
  SELECT g.from_state, g.to_state, CAST(count(t.entity_id) AS BIGINT) AS n
  FROM tgrid g LEFT JOIN train t ON t.state_code = g.from_state AND t.next_state_code = g.to_state
  GROUP BY g.from_state, g.to_state
),
tmat AS (
  SELECT from_state, to_state, n,
         CASE WHEN sum(n) OVER (PARTITION BY from_state) > 0 THEN CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY from_state)
              WHEN from_state = to_state THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS prob
  FROM tcounts
),
m9 AS (
  SELECT {", ".join(f"max(CASE WHEN from_state = {i} AND to_state = {j} THEN prob END) AS m{i}{j}" for i in range(3) for j in range(3))}
  FROM tmat
),
avgs AS (
  SELECT c AS state_code, CAST(count(t.entity_id) AS BIGINT) AS n, coalesce(avg(t.value), 0.0::DOUBLE) AS average
  FROM codes LEFT JOIN train t ON t.state_code = codes.c GROUP BY c
),
a3 AS (
  SELECT max(CASE WHEN state_code = 0 THEN average END) AS a0,
         max(CASE WHEN state_code = 1 THEN average END) AS a1,
         max(CASE WHEN state_code = 2 THEN average END) AS a2
  FROM avgs
),
pw AS (
  WITH RECURSIVE r(from_state, h, p0, p1, p2) AS (
    SELECT c, 0, CASE WHEN c = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, CASE WHEN c = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, CASE WHEN c = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END FROM codes
    UNION ALL
    SELECT r.from_state, r.h + 1,
           r.p0 * m.m00 + r.p1 * m.m10 + r.p2 * m.m20,
           r.p0 * m.m01 + r.p1 * m.m11 + r.p2 * m.m21,
           r.p0 * m.m02 + r.p1 * m.m12 + r.p2 * m.m22
    FROM r, m9 m WHERE r.h < 12
  )
  SELECT * FROM r
),
ph AS (
  SELECT from_state AS state_code, p0 AS p_active, p1 AS p_dormant, p2 AS p_inactive,
         CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS predicted_code
  FROM pw WHERE h = {h}
),
p1s AS (
  SELECT from_state AS state_code, p0 AS p_active, p1 AS p_dormant, p2 AS p_inactive,
         CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS predicted_code
  FROM pw WHERE h = 1
)"""


def pairs_cte(h: int = 2) -> str:
    return f"""
pairs AS (
  SELECT a.entity_id, a.period_start, CAST(a.period_start + INTERVAL {h} MONTH AS DATE) AS target_period,
         a.state_code, b.state_code AS actual_code, b.value AS actual_value
  FROM test a JOIN test b ON b.entity_id = a.entity_id AND b.period_start = CAST(a.period_start + INTERVAL {h} MONTH AS DATE)
),
scored AS (
  SELECT pairs.*, ph.p_active, ph.p_dormant, ph.p_inactive, ph.predicted_code,
         ph.p_active * a3.a0 + ph.p_dormant * a3.a1 + ph.p_inactive * a3.a2 AS expected_value,
         CASE ph.predicted_code WHEN 0 THEN a3.a0 WHEN 1 THEN a3.a1 ELSE a3.a2 END AS value_hard
  FROM pairs JOIN ph USING (state_code), a3
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_P = panel_ctes()
_M = markov_ctes()
_PAIRS = pairs_cte()

EPS = "pow(2, -52)"


def classification_sql(src: str, actual: str, predicted: str, digits: int | None = None, extra: str = "", by: str = "") -> str:
    """Scores over ``src`` (a relation name) as in the evaluation module: one row, or one for each value of ``by``."""

    def rnd(x: str) -> str:
        return f"round({x}, {digits})" if digits is not None else x

    p_act = f"CASE {actual} WHEN 0 THEN p_active WHEN 1 THEN p_dormant ELSE p_inactive END"
    parts = []
    for k in range(3):
        parts.append(
            f"count(*) FILTER (WHERE {actual} = {k}) AS n{k}, count(*) FILTER (WHERE {predicted} = {k}) AS m{k}, "
            f"count(*) FILTER (WHERE {actual} = {k} AND {predicted} = {k}) AS t{k}"
        )
    key, group = (f"{by}, ", f" GROUP BY {by}") if by else ("", "")
    agg = (
        f"SELECT {key}count(*) AS n, count(*) FILTER (WHERE {actual} = {predicted}) AS hit, "
        f"sum(-ln(least(greatest({p_act}, {EPS}), 1 - {EPS}))) AS ll, {', '.join(parts)} FROM {src}{group}"
    )
    prec = " + ".join(f"CASE WHEN n{k} > 0 AND m{k} > 0 THEN n{k} / n * t{k} / m{k} ELSE 0 END" for k in range(3))
    f1 = " + ".join(f"CASE WHEN n{k} > 0 THEN n{k} / n * 2.0::DOUBLE * t{k} / (n{k} + m{k}) ELSE 0 END" for k in range(3))
    return (
        f"SELECT {extra}CAST(n AS BIGINT) AS n, "
        f"{rnd('CASE WHEN n > 0 THEN hit / n END')} AS accuracy, "
        f"{rnd(f'CASE WHEN n > 0 THEN {prec} END')} AS weighted_precision, "
        f"{rnd(f'CASE WHEN n > 0 THEN {f1} END')} AS weighted_f1, "
        f"{rnd('CASE WHEN n > 0 THEN ll / n END')} AS log_loss FROM ({agg}) g"
    )


def regression_sql(src: str, target: str, forecast: str, digits: int | None = 5, extra: str = "", by: str = "") -> str:
    def rnd(x: str) -> str:
        return f"round({x}, {digits})" if digits is not None else x

    key, group = (f"{by}, ", f" GROUP BY {by}") if by else ("", "")
    agg = (
        f"SELECT {key}count(*) AS n, sum(abs({forecast} - {target})) AS sae, sum(({forecast} - {target}) * ({forecast} - {target})) AS sse, "
        f"var_pop({target}) * count(*) AS sst FROM {src}{group}"
    )
    r2 = "CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END"
    return (
        f"SELECT {extra}CAST(n AS BIGINT) AS n, {rnd('CASE WHEN n > 0 THEN sae / n END')} AS mae, "
        f"{rnd('CASE WHEN n > 0 THEN sqrt(sse / n) END')} AS rmse, {rnd(f'CASE WHEN n > 0 THEN {r2} END')} AS r2 FROM ({agg}) g"
    )


_PANEL_COLS = (
    "entity_id, period_label, period_start, value, quantity, invoices, value_per_unit, value_per_invoice, "
    "units_per_invoice, country, first_active, last_active, recency, trailing_mean, trailing_active, "
    "trailing_stddev, state, state_code, next_state, next_state_code, next_observed"
)

_MODE_CASE = """CASE WHEN (c0 > c1 OR (c0 = c1 AND f0 < f1)) AND (c0 > c2 OR (c0 = c2 AND f0 < f2)) THEN 0
            WHEN (c1 > c2 OR (c1 = c2 AND f1 < f2)) THEN 1 ELSE 2 END"""


def _running_mode_sql(partition: str) -> str:
    w = f"OVER ({partition} ORDER BY entity_id, period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cnt = ", ".join(f"sum(CASE WHEN next_state_code = {k} THEN 1 ELSE 0 END) {w} AS c{k}" for k in range(3))
    fst = ", ".join(f"coalesce(min(CASE WHEN next_state_code = {k} THEN rn END) {w}, 9223372036854775807) AS f{k}" for k in range(3))
    return _with(
        _P,
        f"""
tr AS (SELECT *, row_number() OVER ({partition} ORDER BY entity_id, period_start) AS rn FROM train),
cf AS (SELECT entity_id, period_start, next_state_code, {cnt}, {fst} FROM tr),
md AS (SELECT entity_id, period_start, next_state_code, {_MODE_CASE} AS predicted_code FROM cf)""",
    ) + """
SELECT entity_id, period_start, predicted_code,
       CASE WHEN predicted_code = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_active,
       CASE WHEN predicted_code = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_dormant,
       CASE WHEN predicted_code = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_inactive,
       next_state_code FROM md"""


INGEST_WORKBOOK = _with(_P) + f"\nSELECT {_LINE_LIST} FROM lines"

CLEAN_LINES = _with(_P) + f"\nSELECT {_LINE_LIST}, event_date, period_start, period_label, line_value FROM clean"

TRIM_OUTLIERS = _with(_P) + f"\nSELECT {_LINE_LIST}, event_date, period_start, period_label, line_value, threshold FROM trimmed"

LINE_QUALITY_REPORT = _with(
    _P,
    """
grouped AS (SELECT invoice_id, item_id, description, quantity, event_ts, price, entity_id, country, count(*) AS copies FROM raw GROUP BY ALL),
ruled AS (
  SELECT copies,
         CASE WHEN entity_id IS NULL THEN 1
              WHEN description = 'This is a test product.' THEN 2
              WHEN quantity * price IS NULL OR isnan(quantity * price) OR quantity * price < 0 THEN 3
              WHEN quantity * price > (SELECT threshold FROM thr) THEN 4
              ELSE 5 END AS r
  FROM grouped
),
tot AS (SELECT sum(copies) AS all_rows FROM ruled),
counts AS (
  SELECT 'repeated' AS rule, CAST(sum(copies - 1) AS BIGINT) AS lines FROM ruled
  UNION ALL SELECT 'no_customer', CAST(count(*) FILTER (WHERE r = 1) AS BIGINT) FROM ruled
  UNION ALL SELECT 'test_product', CAST(count(*) FILTER (WHERE r = 2) AS BIGINT) FROM ruled
  UNION ALL SELECT 'negative_or_missing_value', CAST(count(*) FILTER (WHERE r = 3) AS BIGINT) FROM ruled
  UNION ALL SELECT 'above_quantile', CAST(count(*) FILTER (WHERE r = 4) AS BIGINT) FROM ruled
  UNION ALL SELECT 'kept', CAST(count(*) FILTER (WHERE r = 5) AS BIGINT) FROM ruled
)""",
) + "\nSELECT rule, lines, lines / all_rows AS share FROM counts, tot"

PERIOD_BUCKETS = _with(
    _P,
    """
anchor AS (SELECT min(CAST(event_ts AS DATE)) AS a FROM lines WHERE entity_id IS NOT NULL),
days AS (SELECT DISTINCT event_date FROM clean),
b AS (
  SELECT event_date,
         CAST(date_trunc('month', event_date) AS DATE) AS month_start,
         make_date(year(event_date), month(event_date) - (month(event_date) - 1) % 2, 1) AS bimonth_start,
         CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         CAST(anchor.a + INTERVAL (14 * floor(date_diff('day', anchor.a, event_date) / 14)) DAY AS DATE) AS biweek_start
  FROM days, anchor
)""",
) + """
SELECT event_date, month_start, strftime(month_start, '%Y-%m') AS month_label,
       bimonth_start, strftime(bimonth_start, '%Y') || '-B' || CAST((month(bimonth_start) + 1) // 2 AS VARCHAR) AS bimonth_label,
       week_start, strftime(week_start, '%Y-%m-%d') AS week_label,
       biweek_start, strftime(biweek_start, '%Y-%m-%d') AS biweek_label
FROM b"""

PERIOD_SNAPSHOT = _with(_P) + "\nSELECT entity_id, period_start, period_label, value, quantity, invoices, value_per_unit, value_per_invoice, units_per_invoice, country FROM snapr"

DENSIFY_PANEL = _with(_P) + "\nSELECT entity_id, period_start, period_label, value, quantity, invoices, value_per_unit, value_per_invoice, units_per_invoice, country FROM dense"

PURCHASE_RECENCY = _with(_P) + "\nSELECT entity_id, period_start, first_active, last_active, recency FROM panel"

TRAILING_FEATURES = _with(_P) + "\nSELECT entity_id, period_start, trailing_mean, trailing_active, trailing_stddev FROM panel"

LABEL_STATE = _with(_P) + "\nSELECT entity_id, period_start, state, state_code, next_state, next_state_code, next_observed FROM panel"

BUILD_PANEL = _with(_P) + f"\nSELECT {_PANEL_COLS} FROM panel"

BUILD_WEEKLY_PANEL = _with(panel_ctes("W")) + f"\nSELECT {_PANEL_COLS} FROM panel"

TEMPORAL_SPLIT = _with(_P) + "\nSELECT entity_id, period_start, is_train FROM panel"

FIRST_ENTITIES = _with(_P) + f"\nSELECT {_PANEL_COLS} FROM panel WHERE entity_id IN (SELECT DISTINCT entity_id FROM panel ORDER BY entity_id LIMIT 100)"

FEATURE_TABLE = _with(_P) + """
SELECT entity_id, period_start, is_train, state_code, next_state_code, value, value_per_unit, value_per_invoice,
       units_per_invoice, invoices, coalesce(trailing_mean, 0.0::DOUBLE) AS trailing_mean,
       coalesce(trailing_active, 0) AS trailing_active, coalesce(trailing_stddev, 0.0::DOUBLE) AS trailing_stddev, recency
FROM panel"""

STATE_COUNTS = _with(_P) + """
SELECT s.state, CAST(count(p.entity_id) AS BIGINT) AS rows, count(p.entity_id) / (SELECT count(*) FROM panel) AS share
FROM (VALUES ('active'), ('dormant'), ('inactive')) s(state) LEFT JOIN panel p ON p.state = s.state
GROUP BY s.state"""

TRANSITION_COUNTS = _with(_P, _M) + "\nSELECT from_state, to_state, n FROM tcounts"

TRANSITION_MATRIX = _with(_P, _M) + "\nSELECT from_state, to_state, n, prob FROM tmat"

CLASS_WEIGHTS = _with(
    _P,
    """
lc AS (SELECT next_state_code, count(*) AS nc FROM train GROUP BY next_state_code),
tot AS (SELECT sum(nc) AS n, count(*) AS c FROM lc)""",
) + """
SELECT t.entity_id, t.period_start, t.next_state_code, tot.n / (tot.c * lc.nc) AS weight
FROM train t JOIN lc USING (next_state_code), tot"""

STATE_AVERAGES = _with(_P, _M) + """
SELECT state_code, CASE state_code WHEN 0 THEN 'active' WHEN 1 THEN 'dormant' ELSE 'inactive' END AS state, n, average FROM avgs"""

ALIGN_HORIZON = _with(_P, _M, _PAIRS) + "\nSELECT entity_id, period_start, target_period, state_code, actual_code, actual_value FROM pairs"

MARKOV_NEXT_STATE = _with(_P, _M) + """
SELECT t.entity_id, t.period_start, t.state_code, p.p_active, p.p_dormant, p.p_inactive, p.predicted_code, t.next_state_code
FROM test t JOIN p1s p USING (state_code)"""

MARKOV_HORIZON = _with(_P, _M) + """
SELECT t.entity_id, t.period_start, 2 AS horizon, t.state_code, p.p_active, p.p_dormant, p.p_inactive, p.predicted_code
FROM test t JOIN ph p USING (state_code)"""

VALUE_SOFT = _with(_P, _M) + """
SELECT t.entity_id, t.period_start, p.p_active, p.p_dormant, p.p_inactive,
       p.p_active * a3.a0 + p.p_dormant * a3.a1 + p.p_inactive * a3.a2 AS expected_value
FROM test t JOIN ph p USING (state_code), a3"""

VALUE_HARD = _with(_P, _M) + """
SELECT t.entity_id, t.period_start, p.predicted_code,
       CASE p.predicted_code WHEN 0 THEN a3.a0 WHEN 1 THEN a3.a1 ELSE a3.a2 END AS value_hard
FROM test t JOIN ph p USING (state_code), a3"""

# Expected value two months after the latest month for every customer.
LATEST_VALUE_FORECAST = _with(_P, _M) + """
SELECT t.entity_id, t.period_start, t.state, p.p_active, p.p_dormant, p.p_inactive,
       CASE p.predicted_code WHEN 0 THEN 'active' WHEN 1 THEN 'dormant' ELSE 'inactive' END AS predicted_state,
       p.p_active * a3.a0 + p.p_dormant * a3.a1 + p.p_inactive * a3.a2 AS expected_value
FROM panel t JOIN ph p USING (state_code), a3
WHERE t.period_start = (SELECT max(period_start) FROM panel)"""

_NEXT = _with(
    _P,
    _M,
    """
mns AS (
  SELECT t.entity_id, t.period_start, t.state_code, p.p_active, p.p_dormant, p.p_inactive, p.predicted_code, t.next_state_code
  FROM test t JOIN p1s p USING (state_code)
)""",
)

MARKOV_NEXT_STATE_REPORT = _NEXT + "\n" + classification_sql("mns", "next_state_code", "predicted_code")

NEXT_STATE_CONFUSION = _NEXT + """,
cells AS (SELECT a.c AS actual_code, b.c AS predicted_code FROM codes a CROSS JOIN codes b),
cnt AS (
  SELECT cells.actual_code, cells.predicted_code, CAST(count(m.entity_id) AS BIGINT) AS n
  FROM cells LEFT JOIN mns m ON m.next_state_code = cells.actual_code AND m.predicted_code = cells.predicted_code
  GROUP BY cells.actual_code, cells.predicted_code
)
SELECT actual_code, predicted_code, n,
       CASE WHEN sum(n) OVER (PARTITION BY actual_code) > 0 THEN 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY actual_code) END AS pct
FROM cnt"""

MARKOV_HORIZON_REPORT = _with(_P, _M, _PAIRS) + "\n" + classification_sql("scored", "actual_code", "predicted_code", 5, "2 AS horizon, ")

HORIZON_CONFUSION = _with(_P, _M, _PAIRS) + """,
cells AS (SELECT a.c AS actual_code, b.c AS predicted_code FROM codes a CROSS JOIN codes b),
cnt AS (
  SELECT cells.actual_code, cells.predicted_code, CAST(count(s.entity_id) AS BIGINT) AS n
  FROM cells LEFT JOIN scored s ON s.actual_code = cells.actual_code AND s.predicted_code = cells.predicted_code
  GROUP BY cells.actual_code, cells.predicted_code
)
SELECT actual_code, predicted_code, n,
       CASE WHEN sum(n) OVER (PARTITION BY actual_code) > 0 THEN 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY actual_code) END AS pct
FROM cnt"""

MARKOV_VALUE_REPORT = (
    _with(_P, _M, _PAIRS)
    + "\n"
    + regression_sql("scored", "actual_value", "expected_value", 5, "'soft' AS method, ")
    + "\nUNION ALL\n"
    + regression_sql("scored", "actual_value", "value_hard", 5, "'hard' AS method, ")
)

_MIX = _with(
    _P,
    _M,
    _PAIRS,
    """
tot AS (SELECT count(*) AS all_rows FROM scored),
mix AS (
  SELECT 'markov' AS source, c AS state_code, CAST(count(s.entity_id) AS BIGINT) AS n
  FROM codes LEFT JOIN scored s ON s.predicted_code = codes.c GROUP BY c
  UNION ALL
  SELECT 'actual', c, CAST(count(s.entity_id) AS BIGINT) FROM codes LEFT JOIN scored s ON s.actual_code = codes.c GROUP BY c
),
mixs AS (SELECT source, state_code, n, CASE WHEN all_rows > 0 THEN n / all_rows END AS share FROM mix, tot)""",
)

STATE_MIX_DRIFT = _MIX + "\nSELECT source, state_code, n, share FROM mixs"

JS_DIVERGENCE = _MIX + """,
pq AS (
  SELECT state_code,
         max(CASE WHEN source = 'markov' THEN (CASE WHEN share = 0 THEN 1e-12 ELSE share END) END) AS p,
         max(CASE WHEN source = 'actual' THEN (CASE WHEN share = 0 THEN 1e-12 ELSE share END) END) AS q
  FROM mixs GROUP BY state_code
)
SELECT CASE WHEN count(*) FILTER (WHERE p IS NULL OR q IS NULL) > 0 THEN NULL
            ELSE 0.5::DOUBLE * sum(p * ln(p / ((p + q) / 2)) + q * ln(q / ((p + q) / 2))) END AS js
FROM pq"""

HORIZON_SWEEP = _with(_P, _M) + """
SELECT from_state, h AS horizon, p0 AS p_active, p1 AS p_dormant, p2 AS p_inactive,
       CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS predicted_code,
       p0 * a3.a0 + p1 * a3.a1 + p2 * a3.a2 AS expected_value
FROM pw, a3 WHERE h BETWEEN 1 AND 12"""


def _sweep_row(h: int) -> str:
    body = _with(_P, markov_ctes(h), pairs_cte(h))
    cls = classification_sql("scored", "actual_code", "predicted_code", 5)
    reg = regression_sql("scored", "actual_value", "expected_value", 5)
    return (
        f"SELECT {h} AS horizon, c.n, c.weighted_f1, c.log_loss, r.mae, r.rmse, r.r2 FROM ("
        f"{body}\n{cls}) c, ({body}\n{reg}) r"
    )


HORIZON_REPORT_SWEEP = "\nUNION ALL\n".join(_sweep_row(h) for h in (2, 3, 4))

SCENARIO_HORIZON = """
WITH codes AS (SELECT * FROM (VALUES (0, 'active'), (1, 'dormant'), (2, 'inactive')) v(c, s)),
sc AS (
  SELECT DISTINCT scenario_id, f.c AS i, t.c AS j, prob
  FROM transition_scenarios x JOIN codes f ON f.s = x.from_state JOIN codes t ON t.s = x.to_state
),
ids AS (SELECT DISTINCT scenario_id FROM transition_scenarios),
cells AS (
  SELECT ids.scenario_id, a.c AS i, b.c AS j,
         CASE WHEN (SELECT count(*) FROM sc WHERE sc.scenario_id = ids.scenario_id AND sc.i = a.c) = 0
              THEN CASE WHEN a.c = b.c THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
              ELSE coalesce((SELECT max(prob) FROM sc WHERE sc.scenario_id = ids.scenario_id AND sc.i = a.c AND sc.j = b.c), 0.0::DOUBLE) END AS prob
  FROM ids, codes a, codes b
),
m9 AS (
  SELECT scenario_id,
""" + ",\n".join(
    f"         max(CASE WHEN i = {i} AND j = {j} THEN prob END) AS m{i}{j}" for i in range(3) for j in range(3)
) + """
  FROM cells GROUP BY scenario_id
),
r AS (
  WITH RECURSIVE r(scenario_id, from_state, h, p0, p1, p2) AS (
    SELECT scenario_id, c, 0, CASE WHEN c = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, CASE WHEN c = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END, CASE WHEN c = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
    FROM ids, codes
    UNION ALL
    SELECT r.scenario_id, r.from_state, r.h + 1,
           r.p0 * m.m00 + r.p1 * m.m10 + r.p2 * m.m20,
           r.p0 * m.m01 + r.p1 * m.m11 + r.p2 * m.m21,
           r.p0 * m.m02 + r.p1 * m.m12 + r.p2 * m.m22
    FROM r JOIN m9 m USING (scenario_id) WHERE r.h < 4
  )
  SELECT * FROM r
)
SELECT scenario_id, CASE from_state WHEN 0 THEN 'active' WHEN 1 THEN 'dormant' ELSE 'inactive' END AS from_state,
       h AS horizon, p0 AS p_active, p1 AS p_dormant, p2 AS p_inactive,
       CASE WHEN p0 >= p1 AND p0 >= p2 THEN 'active' WHEN p1 >= p2 THEN 'dormant' ELSE 'inactive' END AS predicted_state
FROM r WHERE h BETWEEN 1 AND 4"""

PERSISTENCE_BASELINE = _with(_P) + """
SELECT entity_id, period_start, state_code AS predicted_code,
       CASE WHEN state_code = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_active,
       CASE WHEN state_code = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_dormant,
       CASE WHEN state_code = 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS p_inactive,
       next_state_code
FROM train"""

ENTITY_RUNNING_MODE = _running_mode_sql("PARTITION BY entity_id")

GLOBAL_RUNNING_MODE = _running_mode_sql("")

HORIZON_TRAINING_SET = _with(
    _P,
    """
ft AS (
  SELECT entity_id, period_start, is_train, value, value_per_unit, value_per_invoice, units_per_invoice, invoices,
         coalesce(trailing_mean, 0.0::DOUBLE) AS trailing_mean, coalesce(trailing_active, 0) AS trailing_active,
         coalesce(trailing_stddev, 0.0::DOUBLE) AS trailing_stddev, recency
  FROM panel
)""",
) + """
SELECT a.entity_id, a.period_start, a.is_train, a.value_per_unit, a.value_per_invoice, a.units_per_invoice, a.invoices,
       a.trailing_mean, a.trailing_active, a.trailing_stddev, a.recency, b.value AS target
FROM ft a JOIN ft b ON b.entity_id = a.entity_id AND b.is_train = a.is_train
                   AND b.period_start = CAST(a.period_start + INTERVAL 2 MONTH AS DATE)"""


_MONEY = panel_ctes(log_value=False)

PORTFOLIO_OUTLOOK = _with(
    _MONEY,
    _M,
    """
measured AS (
  SELECT 'value' AS measure, state_code, value AS x FROM train
  UNION ALL SELECT 'quantity', state_code, quantity FROM train
  UNION ALL SELECT 'invoices', state_code, invoices FROM train
),
am AS (
  SELECT m.measure, c, coalesce(avg(x), 0) AS a
  FROM (VALUES ('value'), ('quantity'), ('invoices')) m(measure) CROSS JOIN codes
  LEFT JOIN measured t ON t.measure = m.measure AND t.state_code = c GROUP BY ALL
)""",
) + """
SELECT l.country, a0.measure, CAST(pw.h AS INTEGER) AS horizon, count(*) AS customers,
       sum(pw.p0 * a0.a + pw.p1 * a1.a + pw.p2 * a2.a) AS expected
FROM panel l JOIN pw ON pw.from_state = l.state_code AND pw.h BETWEEN 1 AND 4,
     am a0 JOIN am a1 ON a1.measure = a0.measure AND a1.c = 1 JOIN am a2 ON a2.measure = a0.measure AND a2.c = 2
WHERE a0.c = 0 AND l.period_start = (SELECT max(period_start) FROM panel)
GROUP BY ALL"""

SCENARIO_VALUE_FORECAST = _with(
    _MONEY,
    _M,
    f"""
scen AS ({SCENARIO_HORIZON}),
now AS (SELECT state, state_code, count(*) AS n FROM panel WHERE period_start = (SELECT max(period_start) FROM panel) GROUP BY ALL),
fit AS (SELECT h, sum(n * (p0 * a0 + p1 * a1 + p2 * a2)) AS v FROM pw JOIN now ON state_code = from_state, a3 GROUP BY h),
ex AS (
  SELECT scenario_id, horizon, sum(coalesce(n, 0) * p_active) AS e0, sum(coalesce(n, 0) * p_dormant) AS e1,
         sum(coalesce(n, 0) * p_inactive) AS e2
  FROM scen LEFT JOIN now ON state = from_state GROUP BY ALL
)""",
) + """
SELECT scenario_id, horizon, e0 AS expected_active, e1 AS expected_dormant, e2 AS expected_inactive,
       e0 * a0 + e1 * a1 + e2 * a2 AS expected_value, v AS fitted_value
FROM ex JOIN fit ON h = horizon, a3"""

RETURN_CURVE = _with(
    _P,
    """
act AS (
  SELECT period_start AS began, lead(period_start) OVER (PARTITION BY entity_id ORDER BY period_start) AS back,
         (SELECT max(period_start) FROM panel) AS last
  FROM panel WHERE state = 'active'
),
pauses AS (SELECT date_diff('month', began, back) AS len, date_diff('month', began, last) AS seen FROM act),
lengths AS (SELECT unnest(range(1, 1000)) AS months),
curve AS (
  SELECT months, count(*) AS at_risk, count(*) FILTER (WHERE len = months) AS returned
  FROM lengths JOIN pauses ON seen >= months AND (len IS NULL OR len >= months) GROUP BY months
)""",
) + """
SELECT CAST(months AS INTEGER) AS months, at_risk, returned, returned / at_risk AS return_share,
       product(1 - returned / at_risk) OVER (ORDER BY months) AS still_away
FROM curve"""

MARKOV_ASSUMPTION_TEST = _with(
    _P,
    _M,
    """
was AS (SELECT *, lag(state_code) OVER (PARTITION BY entity_id ORDER BY period_start) AS prev FROM panel),
moves AS (
  SELECT 'month' AS grouping, CAST(period_start AS VARCHAR) AS g, state_code AS s, next_state_code AS t FROM was WHERE is_train
  UNION ALL SELECT 'country', country, state_code, next_state_code FROM was WHERE is_train
  UNION ALL SELECT 'recency', CAST(recency AS VARCHAR), state_code, next_state_code FROM was WHERE is_train
  UNION ALL SELECT 'previous_state', CAST(prev AS VARCHAR), state_code, next_state_code FROM was WHERE is_train AND prev IS NOT NULL
),
cells AS (SELECT grouping, s, g, t, count(*) AS c FROM moves GROUP BY ALL),
sums AS (
  SELECT *, sum(c) OVER (PARTITION BY grouping, s) AS n, sum(c) OVER (PARTITION BY grouping, s, g) AS a,
         sum(c) OVER (PARTITION BY grouping, s, t) AS b
  FROM cells
),
found AS (
  SELECT grouping, s, max(n) AS n, count(DISTINCT coalesce('=' || g, '')) AS groups, count(DISTINCT t) AS outcomes,
         greatest(0, 2 * sum(c * ln(c * n / (a * b)))) AS statistic
  FROM sums GROUP BY ALL
),
every AS (SELECT * FROM (VALUES ('month'), ('country'), ('recency'), ('previous_state')) v(grouping) CROSS JOIN codes)""",
) + """
SELECT e.grouping, e.c AS from_state, CAST(coalesce(n, 0) AS BIGINT) AS n, coalesce(groups, 0) AS groups,
       coalesce(outcomes, 0) AS outcomes, coalesce(statistic, 0.0::DOUBLE) AS statistic,
       coalesce((groups - 1) * (outcomes - 1), 0) AS freedom, statistic / (2 * n) AS gain
FROM every e LEFT JOIN found f ON f.grouping = e.grouping AND f.s = e.c"""

ROLLING_BACKTEST = _with(
    _P,
    _M,
    f"""
months AS (SELECT DISTINCT period_start AS o FROM panel),
origins AS (
  SELECT o, CAST(o + INTERVAL 2 MONTH AS DATE) AS target FROM months
  WHERE o > (SELECT min(o) FROM months) AND CAST(o + INTERVAL 2 MONTH AS DATE) IN (SELECT o FROM months)
),
cnt AS (
  SELECT o, g.from_state AS i, g.to_state AS j, count(p.entity_id) AS n
  FROM origins CROSS JOIN tgrid g LEFT JOIN panel p
    ON p.period_start < o AND p.first_active <= o AND p.state_code = g.from_state AND p.next_state_code = g.to_state
  GROUP BY ALL
),
one AS (
  SELECT o, i, j, CASE WHEN sum(n) OVER (PARTITION BY o, i) > 0 THEN n / sum(n) OVER (PARTITION BY o, i)
                       WHEN i = j THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS q
  FROM cnt
),
two AS (SELECT a.o, a.i, b.j, sum(a.q * b.q) AS q FROM one a JOIN one b ON b.o = a.o AND b.i = a.j GROUP BY ALL),
av AS (
  SELECT o, c, coalesce(avg(p.value), 0) AS a
  FROM origins CROSS JOIN codes LEFT JOIN panel p ON p.period_start <= o AND p.first_active <= o AND p.state_code = c
  GROUP BY ALL
),
fc AS (
  SELECT two.o, i, max(q) FILTER (WHERE j = 0) AS p_active, max(q) FILTER (WHERE j = 1) AS p_dormant,
         max(q) FILTER (WHERE j = 2) AS p_inactive, sum(q * a) AS expected_value
  FROM two JOIN av ON av.o = two.o AND av.c = two.j GROUP BY ALL
),
hits AS (
  SELECT g.o AS origin, b.state_code AS actual_code, b.value AS actual_value, fc.*,
         CASE WHEN p_active >= p_dormant AND p_active >= p_inactive THEN 0 WHEN p_dormant >= p_inactive THEN 1 ELSE 2 END AS predicted_code
  FROM origins g JOIN panel a ON a.period_start = g.o AND a.first_active <= g.o
  JOIN panel b ON b.entity_id = a.entity_id AND b.period_start = g.target
  JOIN fc ON fc.o = g.o AND fc.i = a.state_code
),
cs AS ({classification_sql("hits", "actual_code", "predicted_code", None, "origin, ", "origin")}),
rs AS ({regression_sql("hits", "actual_value", "expected_value", None, "origin, ", "origin")})""",
) + """
SELECT o AS origin, target AS target_period, coalesce(cs.n, 0) AS n, accuracy, weighted_f1, log_loss, mae, rmse, r2
FROM origins LEFT JOIN cs ON cs.origin = o LEFT JOIN rs ON rs.origin = o"""


def _rule_sql(rule: str, choice: str, **settings) -> str:
    scores = f"""
cs AS ({classification_sql("scored", "actual_code", "predicted_code", 5)}),
rs AS ({regression_sql("scored", "actual_value", "expected_value", 5)}),
mix AS (
  SELECT count(DISTINCT entity_id) AS customers, avg(CAST(state = 'active' AS INTEGER)) AS active_share,
         avg(CAST(state = 'dormant' AS INTEGER)) AS dormant_share, avg(CAST(state = 'inactive' AS INTEGER)) AS inactive_share
  FROM panel
)"""
    return f"""SELECT '{rule}' AS rule, '{choice}' AS choice, * FROM ({_with(panel_ctes(**settings), _M, _PAIRS, scores)}
SELECT mix.*, cs.n, weighted_f1, log_loss, mae, rmse, r2 FROM mix, cs, rs)"""


RULE_SENSITIVITY = " UNION ALL ".join(
    [
        *(_rule_sql("dormancy_months", str(limit), dormancy=limit) for limit in (3, 6, 12, 18)),
        *(_rule_sql("excluded_text", text, excluded=text) for text in ("This is a test product.", "Carriage charge", "Manual")),
    ]
)


QUERIES = {
    "portfolio_outlook": PORTFOLIO_OUTLOOK,
    "scenario_value_forecast": SCENARIO_VALUE_FORECAST,
    "return_curve": RETURN_CURVE,
    "markov_assumption_test": MARKOV_ASSUMPTION_TEST,
    "rolling_backtest": ROLLING_BACKTEST,
    "rule_sensitivity": RULE_SENSITIVITY,
    "ingest_workbook": INGEST_WORKBOOK,
    "clean_lines": CLEAN_LINES,
    "trim_outliers": TRIM_OUTLIERS,
    "line_quality_report": LINE_QUALITY_REPORT,
    "period_buckets": PERIOD_BUCKETS,
    "period_snapshot": PERIOD_SNAPSHOT,
    "densify_panel": DENSIFY_PANEL,
    "purchase_recency": PURCHASE_RECENCY,
    "trailing_features": TRAILING_FEATURES,
    "label_state": LABEL_STATE,
    "build_panel": BUILD_PANEL,
    "build_weekly_panel": BUILD_WEEKLY_PANEL,
    "temporal_split": TEMPORAL_SPLIT,
    "first_entities": FIRST_ENTITIES,
    "feature_table": FEATURE_TABLE,
    "state_counts": STATE_COUNTS,
    "transition_counts": TRANSITION_COUNTS,
    "transition_matrix": TRANSITION_MATRIX,
    "class_weights": CLASS_WEIGHTS,
    "state_averages": STATE_AVERAGES,
    "align_horizon": ALIGN_HORIZON,
    "markov_next_state": MARKOV_NEXT_STATE,
    "markov_horizon": MARKOV_HORIZON,
    "value_soft": VALUE_SOFT,
    "value_hard": VALUE_HARD,
    "latest_value_forecast": LATEST_VALUE_FORECAST,
    "markov_next_state_report": MARKOV_NEXT_STATE_REPORT,
    "next_state_confusion": NEXT_STATE_CONFUSION,
    "markov_horizon_report": MARKOV_HORIZON_REPORT,
    "horizon_confusion": HORIZON_CONFUSION,
    "markov_value_report": MARKOV_VALUE_REPORT,
    "state_mix_drift": STATE_MIX_DRIFT,
    "js_divergence": JS_DIVERGENCE,
    "horizon_sweep": HORIZON_SWEEP,
    "horizon_report_sweep": HORIZON_REPORT_SWEEP,
    "scenario_horizon": SCENARIO_HORIZON,
    "persistence_baseline": PERSISTENCE_BASELINE,
    "entity_running_mode": ENTITY_RUNNING_MODE,
    "global_running_mode": GLOBAL_RUNNING_MODE,
    "horizon_training_set": HORIZON_TRAINING_SET,
}
