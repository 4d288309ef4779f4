"""Nearest neighbours from a forest of sorted hash strings.

Each tree gives a vector a string of 64 bits, one for each side of a random plane, and keeps the
strings sorted. A query first takes the rows that share its longest prefix in each tree, then
ascends in all trees at once, one bit at a time, until it has met enough rows. Their
distances are computed in full. How many rows are enough is measured: a fixed number of
queries is compared with every row, and the smallest number that finds enough of their true
neighbours is used for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statecast.storage import stage_table

BITS = 64

#: Rows of a sorted array; larger subtrees are dealt out over several.
ARRAY_ROWS = 20_000

#: Bounded sample that the planes' offsets and the ascent are fitted on.
SAMPLE_ROWS, SAMPLE_QUERIES = 2_000, 100


@dataclass
class Planes:
    """Random planes of all trees, each through the middle of the sampled vectors."""

    normals: np.ndarray  # dimensions x (trees * BITS)
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, seed: int) -> Planes:
        normals = np.random.default_rng(seed).standard_normal((sample.shape[1], trees * BITS)).astype(np.float32)
        return cls(normals, np.median(sample @ normals, axis=0))

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as unsigned integers, one row per vector and one column per tree."""
        sides = vectors.astype(np.float32) @ self.normals > self.offsets
        packed = np.packbits(sides.reshape(len(vectors), -1, BITS), axis=2)
        return packed.view(">u8")[:, :, 0].astype(np.uint64)


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows.astype(np.float64) - query.astype(np.float64)) ** 2).sum(axis=1))


def common_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of hash strings."""
    return BITS - np.frexp((a ^ b).astype(np.float64))[1].clip(0, BITS)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 10, trees: int = 24, recall: float = 0.98, seed: int = 7
) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` for which SQL condition ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, with the
    Euclidean distance as score and ties going to the smaller id. Vectors that are null, all zero,
    or hold null or non-finite numbers take no part, nor do those whose length is not the most common
    one, nor rows without id. Copies of one vector are searched once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    value = F.col("embedding")
    sound = value.isNotNull() & F.exists(value, lambda x: x != 0) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    # Adding 0 turns -0.0 into 0.0, so that equal vectors are equal as group keys.
    usable = vectors.select("vec_id", F.expr(is_query).alias("asks"), value).filter(sound & F.col("vec_id").isNotNull())
    usable = usable.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0).cast("float")))
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("embedding") == common["n"])

    # Of each vector's copies the first k + 1 can be among a query's nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first_copies = usable.withColumn("place", place).filter(F.col("place") <= k + 1)
    asking = usable.filter("asks").select("embedding").distinct().withColumn("asks", F.lit(True))
    distinct = stage_table(
        first_copies.groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("copies"))
        .join(asking, "embedding", "left")
        .select(F.col("copies")[0].alias("id"), "copies", "embedding", F.coalesce("asks", F.lit(False)).alias("asks")),
        "vectors",
    )
    n_rows = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    planes = Planes.fit(matrix(sample), trees, seed)
    enough, top = fit_ascent(distinct, planes, n_rows, k, recall)
    strings = _subtrees(distinct, planes, top)
    found = _search(distinct, strings, planes, enough, top, k)

    # Put the copies back: on the side of the neighbours, then on that of the queries.
    best = Window.partitionBy("query").orderBy("score", "id")
    spread = (
        found.withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= k + 1)
        .join(distinct.select("id", "copies"), "id")
        .select("query", "score", F.explode("copies").alias("vec_id"))
    )
    nearest = spread.withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    ).filter(F.col("place") <= k + 1)
    lists = nearest.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    members = usable.filter("asks").join(distinct.select("embedding", F.col("id").alias("query")), "embedding")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        members.select(F.col("vec_id").alias("query_id"), "query")
        .join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def fit_ascent(distinct: DataFrame, planes: Planes, n_rows: int, k: int, recall: float) -> tuple[int, int]:
    """How many rows a query must meet, and the prefix length at which nine tenths of the sampled queries have met them.

    The few that need a shorter one ascend further by themselves, so they don't add to the work of the others.
    """
    asked = distinct.orderBy(F.desc("asks"), F.xxhash64("id", F.lit("ask"))).limit(SAMPLE_QUERIES)
    queries = matrix(asked.select("embedding").toArrow()["embedding"])
    wanted = planes.strings(queries)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((len(queries), BITS + 1), dtype=np.int64)
        best = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in queries]
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            strings = planes.strings(rows)
            for q, query in enumerate(queries):
                bits = common_bits(strings, wanted[q])
                met[q] += np.bincount(bits.ravel(), minlength=BITS + 1)
                near = np.concatenate([best[q][0], distances(rows, query)])
                longest = np.concatenate([best[q][1], bits.max(axis=1)])
                keep = np.argsort(near, kind="stable")[: k + 1]
                best[q] = near[keep], longest[keep]
        for q, (near, longest) in enumerate(best):
            yield pa.RecordBatch.from_pydict(
                {"q": pa.array([q], pa.int32()), "met": [met[q]], "near": [near], "longest": [longest]}
            )

    schema = "q int, met array<long>, near array<double>, longest array<long>"
    # One row for each sampled query and partition; summed up by Spark.
    parts = distinct.select("embedding").mapInArrow(compare, schema)
    counts = parts.select("q", F.posexplode("met").alias("bits", "n")).groupBy("q", "bits").agg(F.sum("n").alias("n"))
    met = np.zeros((len(queries), BITS + 1), dtype=np.int64)
    for q, bits, n in counts.collect():
        met[q, bits] = n
    pairs = parts.select("q", F.explode(F.arrays_zip("near", "longest")).alias("x"))
    place = F.row_number().over(Window.partitionBy("q").orderBy("x.near"))  # the first is the query itself
    true = pairs.withColumn("place", place).filter(F.col("place").between(2, k + 1)).select("q", "x.longest").toPandas()
    met_from = met[:, ::-1].cumsum(axis=1)[:, ::-1]  # rows that share at least so many bits, in any tree
    trees = planes.normals.shape[1] // BITS
    # A row can be met once in each tree, the query itself too; more than k times that is k others.
    least = k * trees + 1
    for enough in np.unique(np.geomspace(least, max(least + 1, n_rows * trees), 200).astype(int)):
        level = (met_from >= enough).sum(axis=1) - 1
        if (true["longest"].to_numpy() >= level[true["q"].to_numpy()]).mean() >= recall:
            break
    return int(enough), int(np.quantile(level, 0.1, method="lower").clip(0, 16))


def _subtrees(distinct: DataFrame, planes: Planes, top: int) -> DataFrame:
    """Hash strings of all rows by tree and subtree, large subtrees dealt out over several arrays."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = planes.strings(matrix(batch.column("embedding")))
            trees = strings.shape[1]
            row = pa.array(np.repeat(np.arange(len(strings)), trees))
            prefix = (strings >> np.uint64(BITS - top)).astype(np.int32) if top else np.zeros(strings.shape, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(row),
                    batch.column("asks").take(row),
                    pa.array(np.tile(np.arange(trees, dtype=np.int32), len(strings))),
                    pa.array(prefix.ravel()),
                    pa.array(strings.ravel().view(np.int64)),
                ],
                names=["id", "asks", "tree", "prefix", "string"],
            )

    schema = "id long, asks boolean, tree int, prefix int, string long"
    strings = stage_table(distinct.select("id", "asks", "embedding").mapInArrow(hashed, schema), "strings")
    # At most 2 ** 16 subtrees in each tree.
    arrays = strings.groupBy("tree", "prefix").agg(F.ceil(F.count("*") / ARRAY_ROWS).cast("int").alias("arrays"))
    return strings.join(F.broadcast(arrays), ["tree", "prefix"])


def _search(distinct: DataFrame, strings: DataFrame, planes: Planes, enough: int, top: int, k: int) -> DataFrame:
    """The nearest rows that each query meets in each sorted array.

    Queries that do not meet enough rows within their subtrees ascend further, over whole subtrees.
    """
    keys = ["tree", "prefix", "array"]
    held = strings.withColumn("array", F.pmod(F.xxhash64("id"), F.col("arrays")).cast("int"))
    asked = strings.filter("asks").withColumn("array", F.explode(F.sequence(F.lit(0), F.col("arrays") - 1)))
    asked_keys = [f"asked_{key}" for key in keys]
    asked = asked.select(
        *(F.col(key).alias(name) for key, name in zip(keys, asked_keys, strict=True)),
        F.col("id").alias("query"),
        F.col("string").alias("wanted"),
    )

    def count(rows: pa.Table, queries: pa.Table) -> pa.Table:
        array = np.sort(rows["string"].to_numpy().view(np.uint64))
        wanted = queries["wanted"].to_numpy().view(np.uint64)
        out = []
        for bits in range(top, BITS + 1):
            low, high = _prefix_range(array, wanted, bits)
            out.append(high - low)
        met = np.stack(out, axis=1) if len(wanted) else np.zeros((0, 1), dtype=np.int64)
        return pa.table({"query": queries["query"], "met": pa.array(list(met), pa.list_(pa.int64()))})

    counted = held.select(*keys, "string").groupBy(keys).cogroup(asked.groupBy(asked_keys))
    met = counted.applyInArrow(count, "query long, met array<long>")
    # The deepest level at which all trees together hold enough rows; null if that lies above the subtrees.
    reached = F.max(F.when(F.col("n") >= enough, F.col("up"))) + top
    levels = stage_table(
        met.select("query", F.posexplode("met").alias("up", "n"))
        .groupBy("query", "up")
        .agg(F.sum("n").alias("n"))
        .groupBy("query")
        .agg((reached if top else F.coalesce(reached, F.lit(0))).alias("bits")),
        "levels",
    )
    asking = asked.join(levels.filter("bits is not null"), "query")
    if top:
        lone = strings.filter("asks").withColumnRenamed("id", "query").join(levels.filter("bits is null"), "query")
        further = _ascend_further(lone.select("query", "string", "tree", "prefix"), strings, enough, top)
        asking = asking.unionByName(further.select(*asking.columns))
    vectors = distinct.select("id", "embedding")

    def nearest(rows: pa.Table, queries: pa.Table) -> pa.Table:
        strings = rows["string"].to_numpy().view(np.uint64)
        order = np.argsort(strings, kind="stable")
        ids, array = rows["id"].to_numpy()[order], strings[order]
        values = matrix(rows["embedding"])[order] if len(rows) else np.zeros((0, 1))
        near: dict[str, list[np.ndarray]] = {"query": [], "id": [], "score": []}
        if len(queries) and len(rows):
            asked_vectors = matrix(queries["vector"])
            wanted = queries["wanted"].to_numpy().view(np.uint64)
            for q, (query, bits) in enumerate(zip(queries["query"].to_numpy(), queries["bits"].to_numpy(), strict=True)):
                low, high = (int(x[0]) for x in _prefix_range(array, wanted[q : q + 1], int(bits)))
                score = distances(values[low:high], asked_vectors[q])
                best = np.lexsort((ids[low:high], score))[: k + 1]
                near["query"].append(np.full(len(best), query))
                near["id"].append(ids[low:high][best])
                near["score"].append(score[best])
        none = {"query": np.int64, "id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, none[c]), *x]) for c, x in near.items()})

    rows = held.select(*keys, "id", "string").join(vectors, "id")
    asking = asking.join(
        vectors.select(F.col("id").alias("query"), F.col("embedding").alias("vector")), "query"
    )
    hits = rows.groupBy(keys).cogroup(asking.groupBy(asked_keys)).applyInArrow(nearest, "query long, id long, score double")
    return hits.distinct()


def _ascend_further(lone: DataFrame, strings: DataFrame, enough: int, top: int) -> DataFrame:
    """The arrays of all subtrees in which ``lone`` queries meet enough rows, over prefixes shorter than ``top``."""

    def upward(table: DataFrame) -> DataFrame:
        table = table.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(top - 1))))
        return table.withColumn("shorter", F.expr(f"prefix div shiftleft(1, {top} - bits)"))

    keys = ["tree", "bits", "shorter"]
    subtrees = strings.groupBy("tree", "prefix").agg(F.count("*").alias("n"), F.first("arrays").alias("arrays"))
    subtrees = upward(subtrees)
    rows = subtrees.groupBy(keys).agg(F.sum("n").alias("n"))
    above = upward(lone).drop("prefix")
    levels = (
        above.join(rows, keys)
        .groupBy("query", "bits")
        .agg(F.sum("n").alias("n"))
        .groupBy("query")
        .agg(F.coalesce(F.max(F.when(F.col("n") >= enough, F.col("bits"))), F.lit(0)).alias("bits"))
    )
    return above.join(levels, ["query", "bits"]).join(subtrees, keys).select(
        F.col("tree").alias("asked_tree"),
        F.col("prefix").alias("asked_prefix"),
        F.explode(F.sequence(F.lit(0), F.col("arrays") - 1)).alias("asked_array"),
        "query",
        F.col("string").alias("wanted"),
        "bits",
    )


def _prefix_range(array: np.ndarray, wanted: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings that share ``bits`` leading bits with each wanted one lie in a sorted array."""
    if bits == 0:
        return np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(array))
    below = np.uint64((1 << (BITS - bits)) - 1)
    return np.searchsorted(array, wanted & ~below), np.searchsorted(array, wanted | below, side="right")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest other ``embeddings`` of every row whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, "vec_id % 100 = 0")
