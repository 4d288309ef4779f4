"""Naive next-state forecasts to compare the models against.

* persistence: the state stays the same;
* random state: a state drawn from the panel's state shares, by a seeded hash of the
  row key, so draws are repeatable and independent of partitioning;
* entity running mode: the customer's most frequent next state so far;
* global running mode: the most frequent next state so far over all rows ordered by
  (customer, period).

All return one-hot probabilities. Running modes include the current row, and ties go
to the state whose first occurrence came first.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statecast.functions import states as S
from statecast.settings import K, STATES


def _one_hot_cols(code: Column) -> list[Column]:
    return [c.alias(f"p_{s}") for c, s in zip(S.one_hot(code), STATES)]


def persistence(rows: DataFrame) -> DataFrame:
    return rows.select(
        "entity_id",
        "period_start",
        F.col("state_code").alias("predicted_code"),
        *_one_hot_cols(F.col("state_code")),
        "next_state_code",
    )


def random_code(state_rows: list[int], seed: int = 42) -> Column:
    """A state code drawn with probabilities proportional to ``state_rows`` (row counts
    per code). The draw is an integer hash of (customer, period, seed) reduced modulo
    the total and compared against the cumulative counts, so it depends only on the
    row key and the seed, and a state with no rows is never drawn."""
    total = sum(state_rows)
    if total <= 0:
        raise ValueError("no rows to draw state shares from")
    u = F.pmod(F.xxhash64(F.lit(seed).cast("long"), F.col("entity_id"), F.col("period_start")), F.lit(total))
    c0, c1 = state_rows[0], state_rows[0] + state_rows[1]
    return F.when(u < c0, F.lit(0)).when(u < c1, F.lit(1)).otherwise(F.lit(2))


def random_states(rows: DataFrame, state_rows: list[int], seed: int = 42) -> DataFrame:
    """One-hot forecast at a state drawn from the state shares (see :func:`random_code`)."""
    return rows.withColumn("drawn_code", random_code(state_rows, seed)).select(
        "entity_id", "period_start", "drawn_code", *_one_hot_cols(F.col("drawn_code"))
    )


def _mode_from_counts(counts: list[Column], firsts: list[Column]) -> Column:
    """Code with the largest count; ties to the smallest first-occurrence key."""
    best = F.greatest(
        *[
            F.struct(c.alias("c"), (-F.coalesce(f, F.lit(1 << 62))).alias("f"), F.lit(k).alias("k"))
            for k, (c, f) in enumerate(zip(counts, firsts))
        ]
    )
    return best.getField("k")


def entity_running_mode(train: DataFrame) -> DataFrame:
    """Most frequent next state among the customer's train rows up to and including
    this one."""
    w = Window.partitionBy("entity_id").orderBy("period_start")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rn = F.row_number().over(w)
    df = train.withColumn("_rn", rn)
    counts = [F.count_if(F.col("next_state_code") == k).over(upto) for k in range(K)]
    firsts = [F.min(F.when(F.col("next_state_code") == k, F.col("_rn"))).over(upto) for k in range(K)]
    code = _mode_from_counts(counts, firsts)
    return df.withColumn("predicted_code", code).select(
        "entity_id", "period_start", "predicted_code", *_one_hot_cols(F.col("predicted_code")), "next_state_code"
    )


def global_running_mode(train: DataFrame, buckets: int | None = None, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Most frequent next state among all train rows up to and including this one, in
    (customer, period) order.

    A single ordered window would put every row in one task. Instead customers are cut
    into ``buckets`` contiguous id ranges (boundaries from an approximate quantile of
    the ids; by default enough ranges for about ``rows_per_bucket`` rows each, and at
    least one per core). Per-bucket state counts (``buckets`` x K numbers) are prefix-summed on the
    driver and added to running counts computed within each bucket. The
    first occurrence of each state in the global order is one global aggregate (K
    keys). The result is exact and does not depend on the bucket cut.
    """
    key = F.struct(F.col("entity_id"), F.col("period_start"))
    firsts_row = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(F.when(F.col("next_state_code") == k, key)).alias(f"f{k}") for k in range(K)],
    ).first()
    if buckets is None:
        buckets = max(train.sparkSession.sparkContext.defaultParallelism, -(-firsts_row["n"] // rows_per_bucket))
    present = sorted((firsts_row[f"f{k}"], k) for k in range(K) if firsts_row[f"f{k}"] is not None)
    first_rank = {k: r for r, (_, k) in enumerate(present)}

    probs = [i / buckets for i in range(1, buckets)]
    # The error must be well below one range, or neighbouring cuts fall together.
    cuts = sorted(set(train.approxQuantile("entity_id", probs, 1 / (4 * buckets)))) if buckets > 1 else []
    df = train.withColumn("_b", F.lit(0.0))
    if cuts:
        ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_id", outputCol="_b")
        df = ranges.transform(train.withColumn("_id", F.col("entity_id").cast("double"))).drop("_id")

    per_bucket = df.groupBy("_b").agg(*[F.count_if(F.col("next_state_code") == k).alias(f"n{k}") for k in range(K)])
    before, offsets = [0] * K, []
    for b, *counts in sorted(per_bucket.collect()):
        offsets.append((b, *before))
        before = [x + n for x, n in zip(before, counts)]
    schema = "_b double, " + ", ".join(f"_before{k} long" for k in range(K))
    df = df.join(F.broadcast(train.sparkSession.createDataFrame(offsets, schema)), "_b")

    w = Window.partitionBy("_b").orderBy("entity_id", "period_start").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.count_if(F.col("next_state_code") == k).over(w) + F.col(f"_before{k}") for k in range(K)]
    # A state not yet seen at this row has count 0 and cannot win, so its first-occurrence
    # rank is only used among seen states, where the global first-occurrence order decides.
    firsts = [F.lit(first_rank.get(k, K)) for k in range(K)]
    code = _mode_from_counts(counts, firsts)
    return df.withColumn("predicted_code", code).select(
        "entity_id", "period_start", "predicted_code", *_one_hot_cols(F.col("predicted_code")), "next_state_code"
    )
