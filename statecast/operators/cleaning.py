"""Line cleaning: sampling, validity rules, the outlier trim and its audit.

Rule order matters and follows the model's definition: repeats are removed on raw
lines (time of day included); the outlier threshold sees cleaned lines before any
log is taken; the log is applied per line only when periods are summed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statecast.functions import periods as P
from statecast.settings import TEST_ITEM_DESCRIPTION
from statecast.sources.workbook import LINE_COLUMNS, distinct_lines


def seeded_unit(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the given values and the seed."""
    h = F.xxhash64(F.lit(seed).cast("long"), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_lines(lines: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Seeded sample of about ``fraction`` of the lines.

    A line is kept when the hash of its own values and the seed falls below the
    fraction, so the sample does not depend on partitioning, file splits or row order.
    """
    u = seeded_unit(seed, *[F.col(c) for c in LINE_COLUMNS])
    return lines.filter(u < F.lit(fraction))


def line_value(df: DataFrame) -> Column:
    return F.col("quantity") * F.col("price")


def is_valid_value(v: Column) -> Column:
    """Value present, a number and not negative; zero-value lines are valid."""
    return v.isNotNull() & ~F.isnan(v) & (v >= 0)


def is_test_item(description: Column, text: str = TEST_ITEM_DESCRIPTION) -> Column:
    """Exactly the test item's text; null descriptions and near variants are not."""
    return F.coalesce(description == F.lit(text), F.lit(False))


def clean_lines(lines: DataFrame, excluded_item: str = TEST_ITEM_DESCRIPTION) -> DataFrame:
    """Keep lines with a customer, not the excluded item and of non-negative value; attach
    the event date, its month and the line value."""
    v = line_value(lines)
    kept = lines.filter(F.col("entity_id").isNotNull() & ~is_test_item(F.col("description"), excluded_item) & is_valid_value(v))
    return with_line_details(kept.select(*LINE_COLUMNS))


def with_line_details(lines: DataFrame) -> DataFrame:
    """Lines with their event date, its month and the line value as further columns."""
    d = F.to_date(F.col("event_ts"))
    return lines.select(
        "*",
        d.alias("event_date"),
        P.month_start(d).alias("period_start"),
        P.month_label(P.month_start(d)).alias("period_label"),
        line_value(lines).alias("line_value"),
    )


# --- exact quantile -----------------------------------------------------------------

# Bins per narrowing pass of the exact order-statistic search.
_BINS = 2048
# Accuracy of the approximate quantile used to bracket the exact one.
_BRACKET_ACCURACY = 10000


def _count_upto(values: DataFrame, x: float):
    r = values.agg(
        F.count_if(F.col("v") <= F.lit(x)).alias("upto"),
        F.min(F.when(F.col("v") > F.lit(x), F.col("v"))).alias("next"),
    ).first()
    return r["upto"], r["next"]


def _kth_smallest(values: DataFrame, k: int, lo: float, hi: float, below: int) -> float:
    """Value of 0-based rank ``k``, given that it lies in [lo, hi] and ``below`` values are < lo.

    Each pass counts the values of the current range in equal-width bins (one small
    aggregate of at most ``_BINS`` rows reaches the driver) and keeps the bin holding
    rank ``k``, shrunk to its own min and max. The range narrows by the bin count per
    pass, and the search ends when a bin holds a single distinct value.
    """
    while True:
        if lo == hi:
            return lo
        width = hi - lo
        in_range = values.filter(F.col("v").between(lo, hi))
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width) * _BINS), F.lit(_BINS - 1)).cast("int")
        bins = (
            in_range.groupBy(b.alias("b"))
            .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        acc = below
        for row in bins:
            if acc + row["n"] > k:
                if row["lo"] == row["hi"]:
                    return row["lo"]
                lo, hi, below = row["lo"], row["hi"], acc
                break
            acc += row["n"]
        else:
            raise RuntimeError("rank outside the value range")


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Exact ``q`` quantile of a column with linear interpolation (null values ignored).

    Sort the n values, take position r = q (n - 1), and interpolate between ranks
    floor(r) and floor(r) + 1. Computed without holding all values in one place: an
    approximate quantile brackets the rank, the bracket is checked by counting, and a
    few binned passes over the bracket find the exact order statistics.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    qa, qb = max(0.0, q - 3.0 / _BRACKET_ACCURACY), min(1.0, q + 3.0 / _BRACKET_ACCURACY)
    head = values.agg(
        F.count("*").alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", F.array(F.lit(qa), F.lit(qb)), _BRACKET_ACCURACY).alias("br"),
    ).first()
    n = head["n"]
    if n == 0:
        return None
    r = q * (n - 1)
    k0 = int(math.floor(r))
    frac = r - k0
    lo, hi = head["br"][0], head["br"][1]
    counts = values.agg(
        F.count_if(F.col("v") < F.lit(lo)).alias("below"),
        F.count_if(F.col("v") <= F.lit(hi)).alias("upto"),
    ).first()
    k1 = min(k0 + 1, n - 1)
    if counts["below"] <= k0 and counts["upto"] > k1:
        below = counts["below"]
    else:
        lo, hi, below = head["vmin"], head["vmax"], 0
    v0 = _kth_smallest(values, k0, lo, hi, below)
    if frac == 0.0 or k1 == k0:
        return v0
    upto, nxt = _count_upto(values, v0)
    v1 = v0 if upto > k1 else nxt
    return v0 + frac * (v1 - v0)


def trim_outliers(clean: DataFrame, q: float = 0.975, threshold: float | None = None) -> DataFrame:
    """Keep lines whose value is at or below the exact ``q`` quantile of all line values.

    The threshold is a scalar, attached as a literal column; lines tied at it stay.
    """
    if threshold is None:
        threshold = exact_quantile(clean, "line_value", q)
    if threshold is None:
        return clean.withColumn("threshold", F.lit(None).cast("double")).limit(0)
    return clean.filter(F.col("line_value") <= F.lit(threshold)).withColumn("threshold", F.lit(float(threshold)))


def approx_outlier_trim(clean: DataFrame, q: float = 0.975, accuracy: int = 10000) -> DataFrame:
    """Large-data variant: an approximate ``q`` quantile of line value (one of the
    values, rank error at most n / ``accuracy``) and the exact kept and dropped counts
    at that threshold, in one row."""
    thr = clean.agg(F.percentile_approx("line_value", F.lit(q), accuracy).alias("t")).first()["t"]
    t = F.lit(thr).cast("double")
    kept = F.count_if(F.col("line_value") <= t)
    return clean.agg(
        t.alias("threshold"),
        kept.alias("kept"),
        (F.count("*") - kept).alias("dropped"),
    )


LINE_RULES = ("repeated", "no_customer", "test_product", "negative_or_missing_value", "above_quantile", "kept")


def line_quality_report(combined: DataFrame, threshold: float | None) -> DataFrame:
    """Lines removed by each cleaning rule, in rule order; each line counts under the
    first rule that removes it.

    ``combined`` is the raw union of the sheets (repeats included); ``threshold`` the
    outlier threshold of the cleaned lines.
    """
    thr = F.lit(threshold).cast("double")
    grouped = combined.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))
    g_v = F.col("quantity") * F.col("price")
    rule = (
        F.when(F.col("entity_id").isNull(), F.lit(1))
        .when(is_test_item(F.col("description")), F.lit(2))
        .when(~is_valid_value(g_v), F.lit(3))
        .when(g_v > thr, F.lit(4))
        .otherwise(F.lit(5))
    )
    totals = grouped.agg(
        F.sum("copies").alias("all"),
        F.sum(F.col("copies") - 1).alias("r0"),
        *[F.sum(F.when(rule == i, F.lit(1)).otherwise(F.lit(0))).alias(f"r{i}") for i in range(1, 6)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(i).alias("ord"), F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("lines"))
            for i, name in enumerate(LINE_RULES)
        ]
    )
    return (
        totals.select(F.col("all"), F.explode(rows).alias("r"))
        .select(
            F.col("r.rule").alias("rule"),
            F.col("r.lines").alias("lines"),
            F.when(F.col("all") > 0, F.col("r.lines") / F.col("all")).alias("share"),
        )
    )
