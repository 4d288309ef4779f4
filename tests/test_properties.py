"""Properties checked against brute-force computations on small made-up data."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statecast.operators import baselines, cleaning


def _brute_quantile(values, q):
    v = sorted(values)
    r = q * (len(v) - 1)
    f = int(np.floor(r))
    if f + 1 >= len(v):
        return v[f]
    return v[f] + (r - f) * (v[f + 1] - v[f])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantile_matches_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([0.0, 1.5, 2.0, 1e6, -3.0]) if rng.random() < 0.3 else rng.lognormvariate(2, 2) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(7)
    for q in (0.0, 0.5, 0.975, 0.999, 1.0):
        assert cleaning.exact_quantile(df, "x", q) == pytest.approx(_brute_quantile(values, q), rel=1e-12, abs=1e-12)


def test_exact_quantile_with_heavy_ties(spark):
    values = [7.0] * 3000 + [1.0, 2.0, 9.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert cleaning.exact_quantile(df, "x", 0.975) == 7.0


def _brute_global_mode(codes):
    counts = {}
    first = {}
    out = []
    for i, c in enumerate(codes):
        counts[c] = counts.get(c, 0) + 1
        first.setdefault(c, i)
        out.append(max(counts, key=lambda k: (counts[k], -first[k])))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_running_mode_matches_brute_force(spark, buckets):
    rng = random.Random(buckets)
    rows = []
    for e in rng.sample(range(1, 10_000), 60):
        for m in range(1, rng.randint(2, 9)):
            rows.append((e, dt.date(2024, m, 1), rng.choice([0, 1, 2, 2])))
    df = spark.createDataFrame(rows, "entity_id long, period_start date, next_state_code int").repartition(5)
    got = {(r.entity_id, r.period_start): r.predicted_code for r in baselines.global_running_mode(df, buckets=buckets).collect()}
    ordered = sorted(rows)
    want = _brute_global_mode([c for _, _, c in ordered])
    assert [got[(e, p)] for e, p, _ in ordered] == want


def test_random_states_repeatable_and_near_shares(spark):
    rows = [(e, dt.date(2024, 1 + m % 12, 1)) for e in range(2000) for m in range(3)]
    df = spark.createDataFrame(rows, "entity_id long, period_start date")
    counts = [100, 0, 300]
    a = {(r.entity_id, r.period_start): r.drawn_code for r in baselines.random_states(df, counts).collect()}
    b = {(r.entity_id, r.period_start): r.drawn_code for r in baselines.random_states(df.repartition(3), counts).collect()}
    assert a == b
    n = len(a)
    assert 1 not in a.values()
    share0 = sum(1 for v in a.values() if v == 0) / n
    assert abs(share0 - 0.25) <= 4 * (0.25 * 0.75 / n) ** 0.5 + 0.001


def test_sample_is_repeatable_and_about_half(spark):
    rows = [(str(i), "s", None, float(i % 7), dt.datetime(2024, 1, 1 + i % 28), 1.0, i % 50, "UK") for i in range(4000)]
    schema = "invoice_id string, item_id string, description string, quantity double, event_ts timestamp_ntz, price double, entity_id bigint, country string"
    df = spark.createDataFrame(rows, schema)
    a = sorted(r.invoice_id for r in cleaning.sample_lines(df, 0.5, 42).collect())
    b = sorted(r.invoice_id for r in cleaning.sample_lines(df.repartition(9), 0.5, 42).collect())
    c = sorted(r.invoice_id for r in cleaning.sample_lines(df, 0.5, 7).collect())
    assert a == b and a != c
    assert abs(len(a) - 2000) <= 4 * (0.25 * 4000) ** 0.5 + 1


def test_panel_rows_survive_repartitioning(spark, data_dir):
    from statecast.plans.workspace import Workspace

    ws = Workspace(spark, f"{data_dir}/sf0.001")
    a = ws.compute_panel().drop("is_train").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Workspace(spark, f"{data_dir}/sf0.001").compute_panel().drop("is_train").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    key = lambda r: (r.entity_id, r.period_start)
    ra = {key(r): r for r in a}
    rb = {key(r): r for r in b}
    assert ra.keys() == rb.keys()
    for k in ra:
        for c in ("state", "next_state", "recency", "country", "invoices"):
            assert ra[k][c] == rb[k][c]
        assert ra[k]["value"] == pytest.approx(rb[k]["value"], rel=1e-9)
