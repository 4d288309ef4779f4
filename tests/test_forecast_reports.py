"""Values of the model reports, worked out again with numpy from the row-level forecasts."""

import os

import numpy as np
import pytest

from pyspark.sql import functions as F

from statecast.operators import next_state
from statecast.plans import jobs, runs
from statecast.plans.forecasting import ForecastRun
from statecast.plans.workspace import workspace
from statecast.settings import FREQUENCIES, STATES, PanelSettings

KEY = ["entity_id", "period_start"]
PROBS = [f"p_{s}" for s in STATES]
VALUES = [f"v_{s}" for s in STATES]


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def forecasts(spark, source):
    """Horizon forecasts of both models, with the value that each state would bring."""
    values = jobs.value_per_state(spark, source).toPandas()
    found = {"markov": jobs.markov_horizon, "boosted": jobs.boosted_horizon}
    return {m: f(spark, source).select(*KEY, *PROBS, "predicted_code").toPandas().merge(values, on=KEY) for m, f in found.items()}


@pytest.fixture(scope="module")
def scored(spark, source, forecasts):
    """The forecasts of rows whose outcome is known."""
    pairs = jobs.forecast_run(spark, source).pairs().select(*KEY, "actual_code", "actual_value").toPandas()
    return {m: rows.merge(pairs, on=KEY) for m, rows in forecasts.items()}


def _soft(rows):
    return (rows[PROBS].to_numpy() * rows[VALUES].to_numpy()).sum(axis=1)


def _errors(actual, forecast):
    actual, error = np.asarray(actual), np.asarray(forecast) - np.asarray(actual)
    r2 = 1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum()
    return {"n": len(actual), "mae": np.abs(error).mean(), "rmse": np.sqrt((error**2).mean()), "r2": r2}


def _classes(rows, actual):
    """Precision and F1 weighted by how often each state occurs, and log-loss."""
    a, p = rows[actual].to_numpy(), rows["predicted_code"].to_numpy()
    precision = f1 = 0.0
    for k in np.unique(a):
        right, share = ((a == k) & (p == k)).sum(), (a == k).mean()
        precision += share * right / max((p == k).sum(), 1)
        f1 += share * 2 * right / ((a == k).sum() + (p == k).sum())
    of_actual = rows[PROBS].to_numpy()[np.arange(len(a)), a].clip(1e-15, 1 - 1e-15)
    return {"n": len(a), "weighted_precision": precision, "weighted_f1": f1, "log_loss": -np.log(of_actual).mean()}


def _agrees(row, expected):
    found = row.asDict()
    assert {k: found[k] for k in expected} == pytest.approx(expected, abs=2e-5)


def test_expected_values_weigh_each_state(spark, source, forecasts):
    found = jobs.value_regression_soft(spark, source).toPandas()
    for model, rows in forecasts.items():
        both = found[found.model == model].merge(rows.assign(soft=_soft(rows)), on=KEY)
        assert len(both) == len(rows) == (found.model == model).sum()
        assert both.expected_value.to_numpy() == pytest.approx(both.soft.to_numpy())


def test_next_state_scores(spark, source):
    found = {"markov": jobs.markov_next_state, "boosted": jobs.boosted_next_state}
    expected = {m: _classes(f(spark, source).filter("next_state_code is not null").toPandas(), "next_state_code") for m, f in found.items()}
    for row in jobs.next_state_report(spark, source).collect():
        _agrees(row, expected[row.model])
    report = jobs.baseline_report(spark, source).collect()
    for row in report:
        if row.split == "test":
            _agrees(row, expected[row.model])
    assert {r.model for r in report if r.split == "train"} == {"persistence", "global_mode", "entity_mode"}


def test_horizon_state_scores(spark, source, scored):
    for row in jobs.horizon_state_report(spark, source).collect():
        _agrees(row, _classes(scored[row.model], "actual_code"))


def test_horizon_value_scores(spark, source, scored):
    averages = np.array([r.average for r in jobs.state_averages(spark, source).orderBy("state_code").collect()])
    for row in jobs.horizon_value_report(spark, source).collect():
        rows = scored[row.model]
        forecast = rows[PROBS].to_numpy() @ averages if row.mapping == "averages" else _soft(rows)
        _agrees(row, _errors(rows.actual_value, forecast))
    rows = scored["markov"]
    of_actual = rows[VALUES].to_numpy()[np.arange(len(rows)), rows.actual_code]
    _agrees(jobs.true_state_value_error(spark, source).first(), _errors(rows.actual_value, of_actual))
    for row in jobs.predicted_active_value_error(spark, source).collect():
        if row.model in scored:
            active = scored[row.model].query("predicted_code == 0")
            if len(active):
                _agrees(row, _errors(active.actual_value, _soft(active)))


def test_direct_forecasts_aim_at_the_later_value(spark, source, scored):
    found = jobs.direct_value_forecast(spark, source).toPandas()
    both = found.merge(scored["markov"], on=KEY)
    assert len(both) == len(found) == len(scored["markov"])
    assert both.target.to_numpy() == pytest.approx(both.actual_value.to_numpy())
    assert _errors(both.target, both.forecast)["rmse"] < _errors(both.target, 0 * both.target)["rmse"]


def test_ablation_scores_the_direct_forecasts(spark, source):
    arms = {r.arm: r for r in runs.ablation_run(spark, source).collect()}
    direct = jobs.direct_value_forecast(spark, source).toPandas()
    assert arms.keys() == {"reduced_features", "random_state", "direct"}
    _agrees(arms["direct"], _errors(direct.target, direct.forecast))


def test_latest_forecast_of_the_boosted_models(spark, source, forecasts):
    found = jobs.boosted_latest_forecast(spark, source).toPandas()
    rows = forecasts["boosted"]
    latest = rows[rows.period_start == rows.period_start.max()]
    both = found.merge(latest.assign(soft=_soft(latest)), on=KEY)
    assert len(both) == len(found) == len(latest) > 0
    assert both.expected_value.to_numpy() == pytest.approx(both.soft.to_numpy())


def test_any_next_state_model_can_be_rolled_out(spark, source):
    run = jobs.forecast_run(spark, source)
    matrix = run.matrix()

    def score(df, state, prefix):
        row = F.element_at(F.array(*[F.array(*map(F.lit, r)) for r in matrix]), state + 1)
        return df.withColumns({f"{prefix}{k}": row[k] for k in range(3)})

    rows = run.test.select(*KEY, "state_code")
    found = next_state.roll_out(score, rows, 3).toPandas().merge(run.markov_horizon(3).toPandas(), on=KEY, suffixes=("", "_markov"))
    assert len(found) == rows.count()
    for p in PROBS:
        assert found[p].to_numpy() == pytest.approx(found[f"{p}_markov"].to_numpy())


def test_sweep_scores_each_configuration(spark, source):
    configs = {r.config_id: r for r in spark.read.parquet(f"{source}/run_configs.parquet").collect()}
    found = runs.config_sweep(spark, source).collect()
    assert {r.config_id for r in found} == configs.keys()
    for row in found:
        config = configs[row.config_id].asDict()
        del config["config_id"]
        assert row.status == ("ok" if config["freq"] in FREQUENCIES else "invalid_freq")
        if row.status == "ok":
            pairs = ForecastRun(workspace(spark, source), PanelSettings(**config)).scored_pairs().toPandas()
            if len(pairs):
                _agrees(row, _classes(pairs, "actual_code"))
            else:  # a horizon beyond the test periods has nothing to score
                assert (row.n, row.weighted_precision, row.weighted_f1, row.log_loss) == (0, None, None, None)


def test_state_mix_at_each_period_length(spark, source):
    found = {(r.freq, r.state): r for r in runs.frequency_comparison(spark, source).collect()}
    assert len(found) == len(FREQUENCIES) * len(STATES)
    for freq in FREQUENCIES:
        panel = workspace(spark, source).panel(PanelSettings(freq=freq)).select(*KEY, "state").toPandas()
        for state in STATES:
            row, n = found[freq, state], int((panel.state == state).sum())
            assert (row.customers, row.periods, row.rows) == (panel.entity_id.nunique(), panel.period_start.nunique(), n)
            assert row.share == pytest.approx(n / len(panel))


def test_walkthrough_scores_the_exported_panel(spark, source):
    found = {(r.report, r.model, r.metric): r for r in runs.prepared_panel_forecast(spark, source).collect()}
    pairs = jobs.forecast_run(spark, source).scored_pairs(3).toPandas()
    row = found["horizon_state", "markov", "accuracy"]
    assert row.n == len(pairs) and row.value == pytest.approx((pairs.predicted_code == pairs.actual_code).mean(), abs=1e-4)
    row = found["horizon_value", "markov/averages", "mae"]
    assert row.value == pytest.approx((pairs.expected_value - pairs.actual_value).abs().mean(), abs=1e-4)


def test_approximate_trim_is_near_the_exact_quantile(spark, source):
    values = np.sort(jobs.clean_workbook_lines(spark, source).toPandas().line_value.to_numpy(float))
    found = jobs.approx_outlier_trim(spark, source).first()
    assert found.kept == (values <= found.threshold).sum() and found.kept + found.dropped == len(values)
    assert abs(np.searchsorted(values, found.threshold) - 0.975 * len(values)) <= 2 + len(values) / 1000
