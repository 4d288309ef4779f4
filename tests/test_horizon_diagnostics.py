"""Horizon diagnostics of the boosted model and the weekly main run, checked against
direct counts over the same scored test pairs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from statecast.plans import jobs, runs
from statecast.settings import FREQUENCIES, K


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pairs(spark, source):
    run = jobs.forecast_run(spark, source)
    return jobs.state_pairs(run).select("actual_code", "markov_code", "boosted_code").cache()


def test_boosted_horizon_confusion_counts_every_pair_once(spark, source, pairs):
    cm = jobs.boosted_horizon_confusion(spark, source).collect()
    assert len(cm) == K * K
    brute = {(r["actual_code"], r["boosted_code"]): r["count"] for r in pairs.groupBy("actual_code", "boosted_code").count().collect()}
    for r in cm:
        assert r["n"] == brute.get((r["actual_code"], r["predicted_code"]), 0)
    assert sum(r["n"] for r in cm) == pairs.count()
    for a in range(K):
        row = [r for r in cm if r["actual_code"] == a]
        if sum(r["n"] for r in row) == 0:
            assert all(r["pct"] is None for r in row)
        else:
            assert sum(r["pct"] for r in row) == pytest.approx(100.0)


def _js(p, q, zero=1e-12):
    p = np.where(np.asarray(p) == 0, zero, p)
    q = np.where(np.asarray(q) == 0, zero, q)
    m = (p + q) / 2
    return 0.5 * float(np.sum(p * np.log(p / m) + q * np.log(q / m)))


def test_state_mix_drift_boosted_shares_and_divergence(spark, source, pairs):
    rows = jobs.state_mix_drift_boosted(spark, source).collect()
    assert sorted({r["source"] for r in rows}) == ["actual", "boosted", "markov"]
    total = pairs.count()
    counts = {
        src: {r[col]: r["count"] for r in pairs.groupBy(col).count().collect()}
        for src, col in (("markov", "markov_code"), ("boosted", "boosted_code"), ("actual", "actual_code"))
    }
    shares = {}
    for r in rows:
        assert r["n"] == counts[r["source"]].get(r["state_code"], 0)
        assert r["share"] == pytest.approx(r["n"] / total)
        shares.setdefault(r["source"], [0.0] * K)[r["state_code"]] = r["share"]
    for src in shares:
        assert sum(shares[src]) == pytest.approx(1.0)
    for r in rows:
        if r["source"] == "actual":
            assert r["js_to_actual"] is None
        else:
            assert r["js_to_actual"] == pytest.approx(_js(shares[r["source"]], shares["actual"]))


def test_markov_side_agrees_with_markov_divergence(spark, source):
    rows = jobs.state_mix_drift_boosted(spark, source).filter(F.col("source") == "markov").collect()
    js = jobs.js_divergence(spark, source).collect()[0]["js"]
    assert all(math.isclose(r["js_to_actual"], js, rel_tol=1e-9) for r in rows)


def test_weekly_run_reports_weekly_scores(spark, source):
    weekly = runs.weekly_forecast_run(spark, source)
    monthly = runs.main_forecast_run(spark, source)
    assert weekly.schema == monthly.schema
    w = weekly.collect()
    assert {r["report"] for r in w} == {r["report"] for r in monthly.collect()}
    js = [r["value"] for r in w if r["report"] == "js_divergence"]
    assert js == [pytest.approx(jobs.js_divergence(spark, source, runs.WEEKLY).collect()[0]["js"])]
    weekly_pairs = jobs.forecast_run(spark, source, runs.WEEKLY).horizon_table(boosted_model=False, regressors=False, random_seed=None).filter("has_partner")
    n = weekly_pairs.count()
    assert {r["n"] for r in w if r["report"] in ("horizon_state", "horizon_value", "true_state_value")} == {n}


def test_markov_frequency_report_matches_direct_scores(spark, source):
    rows = {r["freq"]: r for r in runs.markov_frequency_report(spark, source).collect()}
    assert sorted(rows) == sorted(FREQUENCIES)
    sweep = [r for r in jobs.horizon_report_sweep(spark, source).collect() if r["horizon"] == 2][0]
    for col in ("n", "weighted_f1", "log_loss", "mae", "rmse", "r2"):
        assert rows["M"][col] == pytest.approx(sweep[col])
    for freq, r in rows.items():
        run = jobs.forecast_run(spark, source, runs.MONTHLY.with_(freq=freq))
        t = run.horizon_table(boosted_model=False, regressors=False, random_seed=None).filter("has_partner")
        pd = t.select(*[f"markov_p{k}" for k in range(K)], "actual_value").toPandas()
        assert r["n"] == len(pd)
        forecast = sum(pd[f"markov_p{k}"] * a for k, a in enumerate(run.averages()))
        err = forecast - pd["actual_value"]
        assert r["mae"] == pytest.approx(float(np.mean(np.abs(err))), abs=1e-5)
        assert r["rmse"] == pytest.approx(float(np.sqrt(np.mean(err**2))), abs=1e-5)
