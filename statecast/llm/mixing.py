"""Mix sources to target sizes, drawing better documents first.

A source's target is first filled with complete passes over all its documents. The part that is left is
drawn without replacement: each document gets an exponential random key divided by its quality, and the
documents with the smallest keys are taken until the next would exceed the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statecast.storage import stage_table

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain measure of quality, from 0.05 for text without letters to 1 for nothing but letters."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def sampling_key(quality: Column, seed: int) -> Column:
    """Exponential key of a document, the smaller the likelier to be taken; the same in each run."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text", F.lit(seed)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / quality


def fill_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` with a ``target`` each, from their ``source_size`` and ``weight``.

    Together the targets are ``share`` times all sizes, in proportion to the weights. None exceeds ``most`` times
    its source's size; what would is spread over the other sources by weight until none is above.
    """
    full = F.lit(most) * F.col("source_size")
    budget = min(share, most) * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        # Sources that are full at this level stay full at any higher one, so this ends when no more fill up.
        is_full = full <= F.lit(level) * F.col("weight")
        found = sources.agg(
            F.count_if(is_full).alias("capped"),
            F.coalesce(F.sum(F.when(is_full, full)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).cast("double").alias("weight"),
        ).first()
        if found["capped"] == capped or not found["weight"]:
            break
        capped, level = found["capped"], (budget - found["given"]) / found["weight"]
    return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")).cast("double"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 11,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, source, text``; ``weights`` has a ``weight`` above 0 for every ``source``, null included.
    Returns the columns of ``docs`` with ``size`` (words), ``source_size``, ``target`` (see ``fill_targets``) and
    ``copies``; columns with these names are replaced. ``quality`` is a positive expression over ``docs``, by default
    the share of letters. Documents are taken whole, so a source misses its target by at most part of a document.

    A null text has no words. Rows equal in id, source and text are taken or left together. An empty table stays empty.
    """
    own = ("size", "source_size", "target", "copies")
    quality = letter_share(F.col("text")) if quality is None else quality
    keyed = docs.drop(*own).withColumns({"size": n_words(F.col("text")), "_key": sampling_key(quality, seed)})

    # Texts are read once for this, though ranges are sampled first. Keys spread each source over as many parts as
    # its share of the rows asks for.
    keys = stage_table(keyed.select("source", F.col("_key").alias("key"), "size"), "mix-keys")
    rows = stage_table(keys.repartitionByRange("source", "key").withColumn("part", F.spark_partition_id()), "mix-parts")
    sizes = stage_table(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sizes")
    named = weights.select(F.col("source").alias("of"), "weight")
    targets = fill_targets(sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of"), share, most)
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = targets.withColumn("passes", passes).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )

    # What the first draw leaves open, since the next document is too long, shorter ones fill in a second one.
    none = F.array().cast("array<struct<longest: bigint, below: double>>")
    plan = plan.withColumn("draws", none)
    for _ in range(2):
        plan = stage_table(_draw(rows, plan), "mix-plan")
    plan = stage_table(_close(rows, plan), "mix-plan")
    of = plan.select(F.col("source").alias("_of"), "source_size", "target", "passes", "draws", "closing")
    drawn = _is_drawn(F.col("_key")) | F.coalesce(F.col("_key") == F.col("closing"), F.lit(False))
    return (
        keyed.join(of, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("copies", (F.col("passes") + drawn.cast("int")).cast("int"))
        .select(*docs.drop(*own).columns, *own)
    )


def _is_drawn(key: Column) -> Column:
    return F.exists("draws", lambda d: (F.col("size") <= d["longest"]) & (key < d["below"]))


def _still_open(rows: DataFrame, plan: DataFrame) -> DataFrame:
    of = plan.select(F.col("source").alias("of"), "rest", "draws")
    return rows.join(of, F.col("source").eqNullSafe(F.col("of"))).filter(~_is_drawn(F.col("key")))


def _draw(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more draw for each source, of documents no longer than the ``rest`` of its target.

    A draw takes, by rising key, what fits before the first document that doesn't.
    """
    still = _still_open(rows, plan).filter("size <= rest")
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = still.groupBy("source", "part", "rest").agg(F.sum("size").alias("part_size")).withColumn("before", before)
    # Only the part in which the rest ends is summed row by row; a source without one is taken whole.
    ends = parts.filter("before <= rest and rest < before + part_size").select(
        F.col("source").alias("in_source"), F.col("part").alias("in_part"), "before"
    )
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    first_over = (
        still.join(ends, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
        .withColumn("upto", F.col("before") + running)
        .filter("upto > rest")
        .groupBy(F.col("source").alias("over"))
        .agg(F.min(F.struct("key", "upto", "size")).alias("next"))
    )
    whole = parts.groupBy(F.col("source").alias("whole")).agg(F.sum("part_size").alias("all"))
    drawn = F.coalesce(F.col("next.upto") - F.col("next.size"), "all", F.lit(0))
    # Once a target is met, not even empty documents are drawn.
    below = F.when(F.col("rest") > 0, F.coalesce("next.key", F.lit(float("inf")))).otherwise(0.0)
    draw = F.struct(F.floor("rest").alias("longest"), below.alias("below"))
    return (
        plan.join(first_over, F.col("source").eqNullSafe(F.col("over")), "left")
        .join(whole, F.col("source").eqNullSafe(F.col("whole")), "left")
        .withColumns({"rest": F.col("rest") - drawn, "draws": F.array_append("draws", draw)})
        .select(plan.columns)
    )


def _close(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the key of the one document more, if any, that brings each source nearest to its target."""
    miss = F.abs(F.col("size") - F.col("rest"))
    nearest = F.min(F.struct(miss.alias("miss"), "key"))["key"]
    closing = _still_open(rows, plan).filter(miss < F.col("rest")).groupBy("of").agg(nearest.alias("closing"))
    return plan.join(closing, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all ``documents`` takes from each; sources weigh 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    # One small row for each source.
    weight = F.element_at(F.array(*map(F.lit, (2, 3, 1))), place % 3 + 1)
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mix_sources(docs, weights).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
