"""Boundary cases of periods, states, splits, argmax, running modes and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statecast.functions import periods as P
from statecast.functions import states as S
from statecast.operators import baselines, evaluation as ev, markov, panel as panel_ops, value as value_ops


def test_dormancy_thresholds(spark):
    df = spark.createDataFrame([(r,) for r in (-1, 0, 1, 12, 13, 52, 53)], "recency int")
    q = F.when(F.col("recency") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    monthly = [r[0] for r in df.select(S.label_state(q, F.col("recency"), 12)).collect()]
    weekly = [r[0] for r in df.select(S.label_state(q, F.col("recency"), 52)).collect()]
    assert monthly == ["dormant", "active", "inactive", "inactive", "dormant", "dormant", "dormant"]
    assert weekly[5:] == ["inactive", "dormant"]


def test_period_starts_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),)], "d date")
    a = F.lit("2024-01-05").cast("date")
    r = df.select(
        P.week_start(F.col("d")).alias("w"),
        P.bimonth_start(F.col("d")).alias("b"),
        P.bimonth_label(P.bimonth_start(F.col("d"))).alias("bl"),
    ).collect()
    assert r[0].w == dt.date(2024, 1, 1)
    assert (r[1].b, r[1].bl) == (dt.date(2024, 1, 1), "2024-B1")
    assert (r[2].b, r[2].bl) == (dt.date(2024, 3, 1), "2024-B2")
    two = spark.createDataFrame([(dt.date(2024, 1, 18),), (dt.date(2024, 1, 19),)], "d date")
    got = [x[0] for x in two.select(P.biweek_start(F.col("d"), a)).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 19)]


def test_periods_between_and_shift(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2023, 11, 1))], "a date, b date")
    r = df.select(
        P.periods_between(F.col("a"), F.col("b"), "M").alias("m"),
        P.periods_between(F.col("a"), F.col("b"), "2M").alias("m2"),
        P.shift_periods(F.col("b"), 2, "M").alias("s"),
    ).first()
    assert (r.m, r.m2, r.s) == (4, 2, dt.date(2024, 1, 1))


@pytest.mark.parametrize("n,train", [(1, 0), (4, 3), (5, 4), (25, 20)])
def test_split_counts(spark, n, train):
    df = spark.range(n).select(F.lit(1).cast("long").alias("entity_id"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("period_start"))
    assert panel_ops.temporal_split(df, 0.8).filter("is_train").count() == train


def test_tasks_grow_with_the_dense_panel(spark, monkeypatch):
    monkeypatch.setattr(panel_ops, "ROWS_PER_TASK", 1000)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(50)]
    measures = [F.lit(1.0).alias(m) if m != "invoices" else F.lit(1).cast("long").alias(m) for m in panel_ops.MEASURES]
    snapshot = spark.range(800).select(F.col("id").alias("entity_id"), F.lit(months[0]).alias("period_start"), *measures, F.lit("UK").alias("country"))
    dense = panel_ops.densify(panel_ops.spread_customers(snapshot, 800 * 50), months, "M")
    tasks = dense.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.collect_set("entity_id").alias("ids")).collect()
    assert sum(t.n for t in tasks) == 40_000 and max(t.n for t in tasks) < 3000
    assert sum(len(t.ids) for t in tasks) == 800


def test_argmax_ties_go_low(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (1 / 3, 1 / 3, 1 / 3)], "a double, b double, c double")
    got = [r[0] for r in df.select(S.argmax3(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [0, 1, 0]


def test_entity_running_mode_example(spark):
    rows = [(1, dt.date(2024, m, 1), c) for m, c in zip(range(1, 5), (2, 0, 0, 2))]
    df = spark.createDataFrame(rows, "entity_id long, period_start date, next_state_code int")
    got = [r.predicted_code for r in baselines.entity_running_mode(df).orderBy("period_start").collect()]
    assert got == [2, 2, 0, 2]


def test_matrix_power_example():
    p = [[0.5, 0.0, 0.5], [0.1, 0.9, 0.0], [0.2, 0.1, 0.7]]
    p2 = markov.matrix_power(p, 2)
    want = [[0.35, 0.05, 0.6], [0.14, 0.81, 0.05], [0.25, 0.16, 0.59]]
    for row, w in zip(p2, want):
        assert row == pytest.approx(w)


def test_propagate_fold_equals_matrix_power(spark):
    p = [[0.5, 0.0, 0.5], [0.1, 0.9, 0.0], [0.2, 0.1, 0.7]]
    df = spark.createDataFrame([(k, h) for k in range(3) for h in range(1, 6)], "s int, h int")
    out = df.select("s", "h", markov.propagate(markov.one_hot_array(F.col("s")), markov.matrix_literal(p), F.col("h")).alias("p")).collect()
    for r in out:
        assert r.p == pytest.approx(markov.matrix_power(p, r.h)[r.s])


def test_soft_and_hard_values(spark):
    df = spark.createDataFrame(
        [(0.35, 0.05, 0.6, 2), (0.14, 0.81, 0.05, 1), (0.25, 0.16, 0.59, 2), (0.0749, 0.0003, 0.925, 2)],
        "p_active double, p_dormant double, p_inactive double, predicted_code int",
    )
    soft = [r.expected_value for r in value_ops.soft_value(df, [100.0, 0.0, 0.0]).collect()]
    assert soft[:3] == pytest.approx([35.0, 14.0, 25.0])
    hard = [r.value_hard for r in value_ops.hard_value(df, [100.0, 0.0, 0.0]).collect()]
    assert hard[:3] == [0.0, 0.0, 0.0]
    nb = value_ops.soft_value(df, [661.85, 0.0, 0.0]).collect()[3].expected_value
    assert nb == pytest.approx(49.572565, abs=1e-6)


def test_classification_example(spark):
    actual = [0, 0, 1, 2, 2, 2]
    predicted = [0, 2, 2, 2, 2, 0]
    rows = [(a, p, *[1.0 if k == p else 0.0 for k in range(3)]) for a, p in zip(actual, predicted)]
    df = spark.createDataFrame(rows, "actual_code int, predicted_code int, p_active double, p_dormant double, p_inactive double")
    r = ev.classification_scores(df).first()
    assert (r.n, r.accuracy) == (6, 0.5)
    assert r.weighted_precision == pytest.approx(0.416667, abs=1e-6)
    assert r.weighted_f1 == pytest.approx(0.452381, abs=1e-6)
    assert r.log_loss == pytest.approx(18.021827, abs=1e-6)


def test_regression_example_and_constant_target(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "actual_value double, forecast double")
    r = ev.regression_scores(df).first()
    assert (r.mae, r.rmse, r.r2) == pytest.approx((2.0, 2.160247, -6.0), abs=1e-6)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "actual_value double, forecast double")
    assert ev.regression_scores(const).first().r2 == 1.0
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "actual_value double, forecast double")
    assert ev.regression_scores(off).first().r2 == 0.0
    empty = spark.createDataFrame([], "actual_value double, forecast double")
    e = ev.regression_scores(empty).first()
    assert e.n == 0 and e.mae is None and e.r2 is None


def test_js_divergence_example(spark):
    mix = spark.createDataFrame(
        [("p", 0, 0.5), ("p", 1, 0.5), ("p", 2, 0.0), ("q", 0, 0.5), ("q", 1, 0.25), ("q", 2, 0.25)],
        "source string, state_code int, share double",
    )
    assert ev.js_divergence(mix, "p", "q").first().js == pytest.approx(0.107881, abs=1e-6)
    same = mix.filter("source = 'p'").unionByName(mix.filter("source = 'p'").withColumn("source", F.lit("q")))
    assert ev.js_divergence(same, "p", "q").first().js == pytest.approx(0.0, abs=1e-9)


def test_confusion_rows_sum_to_100(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (2, 2)], "actual_code int, predicted_code int")
    rows = ev.confusion_matrix(df).collect()
    assert len(rows) == 9
    by_actual = {}
    for r in rows:
        by_actual.setdefault(r.actual_code, []).append(r.pct)
    assert sum(by_actual[0]) == pytest.approx(100.0)
    assert by_actual[1] == [None, None, None]


def test_transition_matrix_keeps_unseen_state_in_place(spark):
    train = spark.createDataFrame([(0, 2), (0, 0), (2, 2)], "state_code int, next_state_code int")
    m = markov.collect_matrix(markov.transition_matrix(markov.transition_counts(train)))
    assert m == [[0.5, 0.0, 0.5], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
