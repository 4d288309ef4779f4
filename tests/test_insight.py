"""Planning and insight jobs against direct calculations."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statecast.operators import diagnostics, returns
from statecast.operators.totals import StateValues, total_quantiles
from statecast.plans import insight, jobs, outlook
from statecast.plans.forecasting import ForecastRun
from statecast.plans.workspace import workspace
from statecast.settings import FULL_FEATURES, PanelSettings

PROBS = ["p_active", "p_dormant", "p_inactive"]
KEY = ["entity_id", "period_start"]


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


LINE = "invoice_id string, item_id string, description string, quantity double, event_ts timestamp_ntz, price double, entity_id long, country string"


def _cancelled(lines):
    """Units returned by purchase and units without a purchase, taking one unit at a time off a pile."""
    text = lambda v: (v is not None, v or "")
    order = lambda r: (r[4], r[3] < 0, text(r[0]), r[5], r[3], text(r[2]), text(r[7]))
    piles, returned, lost = {}, {}, {}
    for i, r in sorted(enumerate(lines), key=lambda x: order(x[1])):
        pile = piles.setdefault((r[6], r[1]), [])
        if r[3] > 0:
            returned[i] = 0
            pile += [i] * int(r[3])
        else:
            for _ in range(int(-r[3])):
                if pile:
                    returned[pile.pop()] += 1
                else:
                    lost[i] = lost.get(i, 0) + 1
    return returned, lost


def test_returns_cancel_the_latest_purchases(spark):
    rng = random.Random(1)
    # Invoice lines made up for the test; many share their time.
    times = [np.datetime64("2024-01-01T00:00").astype(object).replace(day=d) for d in (1, 1, 2, 3, 4, 5)]
    lines = []
    for n in range(900):
        sign = rng.choice([1, 1, -1])
        customer, item = rng.randrange(9), rng.choice(["A", "a", "B"])
        lines.append((f"i{n}", item, rng.choice([None, "x"]), float(sign * rng.randrange(1, 9)), rng.choice(times), 2.0, customer, "UK"))
    table = spark.createDataFrame(lines, LINE).repartition(4)
    kept, lost = returns.match_returns(table.filter("quantity > 0"), table.filter("quantity < 0"))
    returned, unmatched = _cancelled(lines)
    assert {r.invoice_id: r.returned for r in kept.collect()} == {f"i{i}": n for i, n in returned.items()}
    assert {r.invoice_id: r.unmatched for r in lost.collect()} == {f"i{i}": n for i, n in unmatched.items()}


def test_lines_are_shuffled_once_to_match_returns(spark):
    # Lines made up for the test.
    line = ("i", "A", None, 1.0, np.datetime64("2024-01-01T00:00").astype(object), 2.0, 1, "UK")
    table = spark.createDataFrame([line], LINE)
    for found in returns.match_returns(table.filter("quantity > 0"), table.filter("quantity < 0")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_net_purchases(spark, source):
    found = insight.net_purchases(spark, source)
    bought = jobs.clean_workbook_lines(spark, source).filter("quantity > 0")
    assert found.count() == bought.count() > found.filter("returned > 0").count() > 0
    assert found.filter("returned < 0 or returned > quantity").count() == 0
    taken = jobs.ingest_workbook(spark, source).filter("entity_id is not null and quantity < 0").agg(F.sum("quantity")).first()[0]
    from statecast import storage

    lost = storage.read_table(spark, workspace(spark, source).path("unmatched_returns")).agg(F.sum("unmatched")).first()[0]
    assert found.agg(F.sum("returned")).first()[0] + (lost or 0) == pytest.approx(-taken)


@pytest.mark.parametrize("customers", [[3, 1, 4], [40, 200, 90], [30_000, 90_000, 50_000]])
def test_range_of_a_total(spark, customers):
    rng = np.random.default_rng(4)
    spent = np.round(rng.lognormal(4, 1.4, 600), 2)
    rows = [(0, float(v)) for v in spent] + [(2, 0.0)] * 50 + [(2, 17.5)] * 3
    values = StateValues.of(spark.createDataFrame(rows, "state_code int, value double"))
    chances = np.array([[0.6, 0.1, 0.3], [0.05, 0.9, 0.05], [0.3, 0.2, 0.5]])
    mean, found = total_quantiles(values, np.array(customers), chances, (0.05, 0.5, 0.95))
    draws, later = 40_000 if sum(customers) < 1000 else 1500, np.array(customers)
    states = sum(rng.multinomial(n, p, draws) for n, p in zip(later, chances))
    pick = lambda pool, counts: np.array([rng.choice(pool, c).sum() for c in counts])
    totals = pick(spent, states[:, 0]) + 17.5 * rng.binomial(states[:, 2], 3 / 53)
    assert mean == pytest.approx(totals.mean(), rel=0.03)
    allowed = 0.02 + 2.5 / math.sqrt(draws) / 2
    for x, q in zip(found, (0.05, 0.5, 0.95)):
        assert (totals < x).mean() <= q + allowed and (totals <= x + 1e-6).mean() >= q - allowed


def test_range_agrees_with_the_outlook(spark, source):
    ranges = {r.horizon: r for r in outlook.revenue_range(spark, source).collect()}
    totals = outlook.portfolio_outlook(spark, source).filter("measure = 'value'").groupBy("horizon").agg(
        F.sum("expected").alias("expected"), F.sum("customers").alias("customers")
    )
    for r in totals.collect():
        assert ranges[r.horizon].expected == pytest.approx(r.expected)
        assert ranges[r.horizon].customers == r.customers
        assert ranges[r.horizon].low <= ranges[r.horizon].middle <= ranges[r.horizon].high


def test_supplied_matrix_and_model_replace_the_fitted_ones(spark, source):
    ws = workspace(spark, source)
    stay = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]

    class Fixed(diagnostics.NextStateModel):
        def raw_scores(self, df, state, prefix):
            return df.withColumns({f"{prefix}{k}": F.lit(float(k == 2)) for k in range(3)})

    run = ForecastRun(ws, PanelSettings(), matrix=stay, next_state_model=Fixed())
    rows = run.state_table().collect()
    assert rows and all(r.markov_code == r.state_code and r.boosted_code == 2 for r in rows)


def test_swapped_model(spark, source):
    found = insight.swapped_model_forecast(spark, source).toPandas()
    rows = jobs.feature_table(spark, source).filter("not is_train").toPandas()
    both = found.merge(rows, on=KEY, suffixes=("", "_row"))
    assert len(both) == len(found) == len(rows)
    m = both[[f"m_{j}{k}" for j in range(3) for k in range(3)]].to_numpy().reshape(-1, 3, 3)
    assert m.sum(axis=2) == pytest.approx(1)
    here = both.state_code.to_numpy()
    two = np.einsum("ij,ijk->ik", m[np.arange(len(m)), here], m)
    assert both[PROBS].to_numpy() == pytest.approx(two)
    loss = -np.log(m[np.arange(len(m)), here, both.next_state_code]).mean()
    train = jobs.feature_table(spark, source).filter("is_train").toPandas().next_state_code.value_counts(normalize=True)
    assert loss < -np.log(both.next_state_code.map(train)).mean()
    assert np.ptp(m[:, 0, 0]) > 0


def test_importance_of_inputs(spark):
    class OnlyInvoices(diagnostics.NextStateModel):
        def raw_scores(self, df, state, prefix):
            p = F.when(F.col("invoices") > 0, 0.9).otherwise(0.1)
            return df.withColumns({f"{prefix}0": p, f"{prefix}1": 1 - p, f"{prefix}2": F.lit(0.0)})

    rows = [(i, i % 3, int(i % 2 == 0), 5, 1 - int(i % 2 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "entity_id long, period_start int, invoices int, same int, next_state_code int")
    inputs = ("invoices", "same")
    one = {r.input: r for r in diagnostics.input_importance(OnlyInvoices(), table.coalesce(1), inputs).collect()}
    two = {r.input: r for r in diagnostics.input_importance(OnlyInvoices(), table.repartition(7), inputs).collect()}
    assert one["same"].loss_rise == pytest.approx(0) and one["invoices"].n == 400
    # Half of the rows get the other half's value.
    assert one["invoices"].loss_rise == pytest.approx(math.log(9) / 2, rel=0.2)
    assert one["invoices"].loss_rise == pytest.approx(two["invoices"].loss_rise)
    empty = diagnostics.input_importance(OnlyInvoices(), table.limit(0), inputs).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, None, None, None)] * 2


def test_transition_drivers(spark, source):
    found = insight.transition_drivers(spark, source).collect()
    report = [r for r in jobs.next_state_report(spark, source).collect() if r.model == "boosted"][0]
    assert [r.input for r in found] == ["state_code", *FULL_FEATURES]
    assert {(r.n, round(r.log_loss, 9)) for r in found} == {(report.n, round(report.log_loss, 9))}


def test_calibration_counts_every_pair(spark, source):
    found = insight.horizon_calibration(spark, source).toPandas()
    pairs = jobs.aligned_pairs(spark, source).toPandas()
    for (_, state), bands in found.groupby(["model", "state_code"]):
        assert bands.n.sum() == len(pairs)
        assert (bands.n * bands.observed_share).sum() == pytest.approx((pairs.actual_code == state).sum())
        assert ((bands.mean_prob >= bands.band / 10 - 1e-12) & (bands.mean_prob <= (bands.band + 1) / 10 + 1e-12)).all()
    edges = spark.createDataFrame([(b / 10,) for b in range(11)] + [(np.nextafter(0.6, 0).item(),)], "p double")
    bands = [r[0] for r in edges.select(diagnostics.probability_band(F.col("p"))).collect()]
    assert bands == [*range(10), 9, 5]


def test_method_comparison(spark, source):
    found = insight.method_comparison(spark, source).toPandas()
    run = jobs.forecast_run(spark, source)
    direct = jobs.direct_value_forecast(spark, source).toPandas()
    table = run.scored_table().filter("has_partner")
    named = {f"{a}/{b}": c for (a, b), c in jobs.value_forecasts(run).items()}
    pairs = table.select(*KEY, "actual_value", *[c.alias(n) for n, c in named.items()]).toPandas().merge(direct, on=KEY)
    assert len(pairs) == len(direct)
    for r in found.itertuples():
        d = (pairs[f"{r.model}/{r.mapping}"] - pairs.actual_value).abs() - (pairs.forecast - pairs.target).abs()
        by_customer = (d - d.mean()).groupby(pairs.entity_id).sum()
        assert (r.n, r.customers) == (len(pairs), len(by_customer))
        assert r.difference == pytest.approx(d.mean()) == pytest.approx(r.mae - r.direct_mae)
        assert r.std_error == pytest.approx(math.sqrt((by_customer**2).sum()) / len(pairs))
        assert r.upper - r.lower == pytest.approx(2 * 1.96 * r.std_error)


def test_weekly_confusion(spark, source):
    found = insight.weekly_horizon_confusion(spark, source).toPandas()
    pairs = jobs.forecast_run(spark, source, jobs.WEEKLY).state_table().filter("has_partner").toPandas()
    assert len(found) == 18
    for r in found.itertuples():
        actual = pairs.actual_code == r.actual_code
        assert r.n == (actual & (pairs[f"{r.model}_code"] == r.predicted_code)).sum() and r.actual_n == actual.sum()
        assert math.isnan(r.pct) if not r.actual_n else r.pct == pytest.approx(100 * r.n / r.actual_n)
