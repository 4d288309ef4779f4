"""From cleaned lines to the dense customer x period panel with features and states.

Shuffle plan. Lines are summed per (customer, period) with a map-side partial
aggregate, so a customer holding a large share of all lines is reduced to at most one
row per period before anything is keyed by customer alone. The sparse snapshot is then
grouped by customer into one bounded map (one entry per period the customer bought
in) and exploded over the list of observed periods. That leaves the panel
hash-partitioned by customer, with every customer holding exactly one row per period,
so all later per-customer windows (country fill, recency, trailing features, next
state, split) share that partitioning and one sort, with no further exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statecast.functions import periods as P
from statecast.functions import states as S

MEASURES = ("value", "quantity", "invoices", "value_per_unit", "value_per_invoice", "units_per_invoice")

PANEL_COLUMNS = (
    "entity_id",
    "period_label",
    "period_start",
    "value",
    "quantity",
    "invoices",
    "value_per_unit",
    "value_per_invoice",
    "units_per_invoice",
    "country",
    "first_active",
    "last_active",
    "recency",
    "trailing_mean",
    "trailing_active",
    "trailing_stddev",
    "state",
    "state_code",
    "next_state",
    "next_state_code",
    "next_observed",
)

SNAPSHOT_COLUMNS = ("entity_id", "period_start", "period_label", *MEASURES, "country")

#: Panel rows that one task sorts by customer and period; they fit in its memory.
ROWS_PER_TASK = 1_000_000


def entity_window() -> Window:
    """Rows of one customer in period order: the window every per-customer feature uses."""
    return Window.partitionBy("entity_id").orderBy("period_start")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def assign_periods(lines: DataFrame, freq: str, anchor: dt.date | None = None) -> DataFrame:
    """Replace the monthly ``period_start`` / ``period_label`` of cleaned lines with those of ``freq``."""
    a = F.lit(anchor).cast("date") if anchor is not None else None
    start = P.period_start(F.col("event_date"), freq, a)
    return lines.withColumn("period_start", start).withColumn("period_label", P.period_label(F.col("period_start"), freq))


def period_snapshot(lines: DataFrame, log_value: bool = True) -> DataFrame:
    """Per (customer, period) with at least one line: summed value, units, distinct
    invoices, three ratios and the first country.

    value sums log1p of each line value (the log is per line, before summing) unless
    ``log_value`` is off. The country is that of the earliest line by (event time,
    invoice, item, country) among lines that carry one.
    """
    v = F.log1p(F.col("line_value")) if log_value else F.col("line_value")
    first_country = F.min(
        F.when(
            F.col("country").isNotNull(),
            F.struct(F.col("event_ts"), F.col("invoice_id"), F.col("item_id"), F.col("country")),
        )
    )
    snap = lines.groupBy("entity_id", "period_start").agg(
        F.min("period_label").alias("period_label"),
        F.sum(v).alias("value"),
        F.sum("quantity").cast("double").alias("quantity"),
        F.count_distinct("invoice_id").alias("invoices"),
        first_country.getField("country").alias("country"),
    )
    return snap.select(
        "entity_id",
        "period_start",
        "period_label",
        "value",
        "quantity",
        "invoices",
        safe_ratio(F.col("value"), F.col("quantity")).alias("value_per_unit"),
        safe_ratio(F.col("value"), F.col("invoices")).alias("value_per_invoice"),
        safe_ratio(F.col("quantity"), F.col("invoices")).alias("units_per_invoice"),
        "country",
    )


def observed_periods(lines: DataFrame) -> list[dt.date]:
    """Sorted distinct period starts of the lines (bounded by the calendar span)."""
    rows = lines.select("period_start").distinct().orderBy("period_start").collect()
    return [r[0] for r in rows]


def spread_customers(snapshot: DataFrame, dense_rows: int) -> DataFrame:
    """Deal the customers of a large snapshot out to so many tasks that each one's part of the ``dense_rows`` fits in memory.

    Spark sizes tasks by the bytes of the sparse snapshot, but every customer becomes one row for each period.
    """
    tasks = -(-dense_rows // ROWS_PER_TASK)
    if tasks <= 1:
        return snapshot
    return snapshot.repartition(max(tasks, snapshot.sparkSession.sparkContext.defaultParallelism), "entity_id")


def densify(snapshot: DataFrame, periods: list[dt.date], freq: str) -> DataFrame:
    """Every customer of the snapshot x every observed period.

    Measures come from the snapshot row or are 0; country is filled forward, then
    backward, within the customer. A period no one bought in is not in ``periods``
    and so not in the panel.
    """
    per_entity = snapshot.groupBy("entity_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("period_start", F.struct(*MEASURES, "country").alias("m")))
        ).alias("by_period")
    )
    period_list = F.array(*[F.lit(p) for p in periods]) if periods else F.array().cast("array<date>")
    exploded = per_entity.select("entity_id", "by_period", F.explode(period_list).alias("period_start"))
    hit = F.try_element_at(F.col("by_period"), F.col("period_start"))
    dense = exploded.select(
        "entity_id",
        "period_start",
        *[F.coalesce(hit.getField(m), F.lit(0).cast("long" if m == "invoices" else "double")).alias(m) for m in MEASURES],
        hit.getField("country").alias("country"),
    )
    w = entity_window()
    fwd = F.last("country", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first("country", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return dense.select(
        "entity_id",
        "period_start",
        P.period_label(F.col("period_start"), freq).alias("period_label"),
        *MEASURES,
        F.coalesce(fwd, bwd).alias("country"),
    )


def add_recency(panel: DataFrame, freq: str) -> DataFrame:
    """First active period (whole history), last active period so far, and whole periods
    since it (0 when active, -1 before any purchase)."""
    w = entity_window()
    active_start = F.when(F.col("quantity") > 0, F.col("period_start"))
    first_active = F.min(active_start).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last_active = F.max(active_start).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (
        panel.withColumn("first_active", first_active)
        .withColumn("last_active", last_active)
        .withColumn(
            "recency",
            F.coalesce(P.periods_between(F.col("period_start"), F.col("last_active"), freq), F.lit(-1)).cast("int"),
        )
    )


def add_trailing(panel: DataFrame, lookback: int) -> DataFrame:
    """Mean value, count of active rows and sample deviation of value over the customer's
    ``lookback`` preceding panel rows (never the current row). Null when there is no
    preceding row; the deviation needs two."""
    frame = entity_window().rowsBetween(-lookback, -1)
    n = F.count(F.lit(1)).over(frame)
    return (
        panel.withColumn("trailing_mean", F.avg("value").over(frame))
        .withColumn("trailing_active", F.when(n > 0, F.count_if(F.col("quantity") > 0).over(frame)).cast("long"))
        .withColumn("trailing_stddev", F.stddev_samp("value").over(frame))
    )


def add_states(panel: DataFrame, dormancy: int) -> DataFrame:
    """State of each row and of the customer's next row; the last row takes its own state
    and is flagged ``next_observed`` false."""
    w = entity_window()
    state = S.label_state(F.col("quantity"), F.col("recency"), dormancy)
    nxt = F.lead("state").over(w)
    return (
        panel.withColumn("state", state)
        .withColumn("state_code", S.state_code(F.col("state")))
        .withColumn("next_observed", nxt.isNotNull())
        .withColumn("next_state", F.coalesce(nxt, F.col("state")))
        .withColumn("next_state_code", S.state_code(F.col("next_state")))
    )


def label_panel(dense: DataFrame, freq: str, lookback: int, dormancy: int) -> DataFrame:
    """Recency, trailing features and states on a dense panel, in the panel's column order."""
    out = add_states(add_trailing(add_recency(dense, freq), lookback), dormancy)
    return out.select(*PANEL_COLUMNS)


def temporal_split(panel: DataFrame, train_ratio: float = 0.8) -> DataFrame:
    """``is_train``: each customer's first floor(n x ratio) rows by period; the rest are test."""
    w = entity_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("entity_id"))
    rn = F.row_number().over(w)
    return panel.withColumn("is_train", rn <= F.floor(n * F.lit(float(train_ratio))))


def first_entities(panel: DataFrame, n: int = 100) -> DataFrame:
    """Every row of the ``n`` customers with the smallest ids (a bounded semi-join)."""
    ids = panel.select("entity_id").distinct().orderBy("entity_id").limit(n)
    return panel.join(F.broadcast(ids), "entity_id", "left_semi")


def fill_features(panel: DataFrame) -> DataFrame:
    """Missing trailing features become 0; nothing else changes."""
    return panel.fillna(0, subset=["trailing_mean", "trailing_active", "trailing_stddev"])
