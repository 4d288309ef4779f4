"""Move documents to new shards with as few bytes on the way as possible.

A minimum-cost flow from the old shards' sizes to the new ones' capacities says how many bytes go where; staying
costs nothing. The driver sees these totals alone. The documents of each old shard are counted in blocks, a running
sum over the blocks lines them up, and the flow cuts the line: each block goes to the shard in whose stretch its
middle lies. Equal texts share a block, unless their copies come to more than a hundredth of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statecast.llm.columns import set_aside
from statecast.storage import stage_table

#: Blocks that make up an even shard, and how many of them the copies of one text may fill together.
BLOCKS, TOGETHER = 1000, 10

#: Bytes of text in a written file; blocks are no larger either.
FILE_BYTES = 128 << 20


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard to each new one at the least total cost.

    Sends along the cheapest path that still has room until nothing is left; a path may take back
    earlier transfers. ``capacity`` must hold all of ``supply``.
    """
    n, m = cost.shape
    left, room = supply.astype(np.int64), capacity.astype(np.int64)
    flow = np.zeros((n, m), dtype=np.int64)
    while left.sum() > 0:
        to_old = np.where(left > 0, 0.0, np.inf)
        to_new = np.full(m, np.inf)
        from_old, from_new = np.zeros(m, dtype=int), np.full(n, -1)
        for _ in range(n + m):
            reach = to_old[:, None] + cost
            shorter = reach.min(axis=0) < to_new - 1e-9
            from_old[shorter] = reach.argmin(axis=0)[shorter]
            to_new = np.where(shorter, reach.min(axis=0), to_new)
            back = np.where(flow > 0, to_new - cost, np.inf)
            shorter_back = back.min(axis=1) < to_old - 1e-9
            from_new[shorter_back] = back.argmin(axis=1)[shorter_back]
            to_old = np.where(shorter_back, back.min(axis=1), to_old)
            if not shorter.any() and not shorter_back.any():
                break
        target = int(np.where(room > 0, to_new, np.inf).argmin())
        path, new = [], target
        while True:
            old = int(from_old[new])
            path.append((old, new, 1))
            if from_new[old] < 0:
                break
            new = int(from_new[old])
            path.append((old, new, -1))
        amount = min(left[old], room[target], *(flow[i, j] for i, j, sign in path if sign < 0))
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[old] -= amount
        room[target] -= amount
    return flow


def reshard(docs: DataFrame, n_old: int, n_new: int) -> DataFrame:
    """Rewrite documents from ``n_old`` shards, given in column ``old_shard``, to ``n_new`` even ones.

    Returns the columns of ``docs`` as read from the new files, with ``size`` (UTF-8 bytes of the text
    and 1), ``shard`` and ``slot``, the place within the shard. Files hold their rows in the order of the slots.
    Shards that gain and lose nothing keep their files: their rows are read from ``docs``. Equal texts of one old
    shard stay together unless their copies come to more than a hundredth of a shard; those are dealt out by id.
    Rows whose ``old_shard`` is null or unknown are new and go where there is room. A null text is empty; an empty
    table stays empty. Columns of ``docs`` called ``size``, ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    plain, named_back = set_aside(docs.drop("size", "shard", "slot"), "doc_id", "text", "old_shard")
    text = F.coalesce("text", F.lit(""))
    known = F.col("old_shard").between(0, n_old - 1)
    sized = plain.withColumns(
        {
            "size": F.octet_length(text).cast("long") + 1,
            "text_key": F.xxhash64(text),
            "source": F.when(known, F.col("old_shard")).otherwise(n_old).cast("int"),
        }
    )
    supply = np.zeros(n_old + 1, dtype=np.int64)
    for source, size in sized.groupBy("source").agg(F.sum("size")).collect():  # one row for each old shard
        supply[source] = size
    total = int(supply.sum())
    capacity = np.full(n_new, total // n_new) + (np.arange(n_new) < total % n_new)
    moves = np.arange(n_old + 1)[:, None] != np.arange(n_new)
    moves[n_old] = True
    flow = cheapest_flow(supply, capacity, moves.astype(float))
    sent = (flow > 0) & moves
    gains, loses = sent.any(axis=0), sent.any(axis=1)
    affected = [new for new in range(n_new) if gains[new] or (new < n_old and loses[new])]

    block_bytes = min(max(1, total // (n_new * BLOCKS)), FILE_BYTES)
    keyed = _in_blocks(sized, supply, block_bytes)
    plan = stage_table(_deal_blocks(keyed, flow), "blocks")
    in_file = Window.partitionBy("shard", "file").orderBy(*BLOCK, "doc_id", "size")
    placed = (
        keyed.join(plan, BLOCK)
        .withColumn("slot", F.col("file_start") + F.row_number().over(in_file) - 1)
        .select(*plain.columns, "size", "slot", "shard")
    )
    is_affected = F.col("shard").isin(affected)
    rewritten = stage_table(placed.filter(is_affected), "shards", ("shard",))
    if len(affected) == n_new:
        return named_back(rewritten)
    return named_back(rewritten.unionByName(placed.filter(~is_affected)))


#: What names a block: its old shard, whether it holds one text alone, that text or a number, and a part of the copies.
BLOCK = ["source", "alone", "number", "part"]


def _in_blocks(sized: DataFrame, supply: np.ndarray, block_bytes: int) -> DataFrame:
    """Each row with the name of its block. Texts whose copies fill a block have blocks of their own."""
    spark = sized.sparkSession
    counts = [(i, int(n) // block_bytes + 1) for i, n in enumerate(supply)]
    counts = F.broadcast(spark.createDataFrame(counts, "source int, blocks long"))
    # No more texts than blocks can be this large. Spark broadcasts them while they are few.
    large = sized.groupBy("source", "text_key").agg(F.sum("size").alias("text_bytes"))
    large = stage_table(large.filter(F.col("text_bytes") > block_bytes), "large-texts")
    is_torn = F.col("text_bytes") > TOGETHER * block_bytes
    parts = F.when(is_torn, F.ceil(F.col("text_bytes") / block_bytes)).otherwise(1)
    alone = F.col("text_bytes").isNotNull()
    return (
        sized.join(counts, "source")
        .join(large, ["source", "text_key"], "left")
        .withColumns(
            {
                "alone": alone,
                "number": F.when(alone, F.col("text_key")).otherwise(F.pmod("text_key", "blocks")),
                "part": F.when(alone, F.pmod(F.xxhash64("doc_id"), parts)).otherwise(0),
            }
        )
        .drop("text_key", "blocks")
    )


def _deal_blocks(keyed: DataFrame, flow: np.ndarray) -> DataFrame:
    """The new shard of each block, the file there, and the slot that the file starts with.

    Large texts come first in an old shard's line and its largest transfer takes them, so that the cuts fall
    between small blocks.
    """
    cuts = []
    for source, row in enumerate(flow):
        order = [int(i) for i in np.argsort(-row, kind="stable") if row[i] > 0]
        cuts.append((source, list(zip(np.cumsum(row[order]).tolist(), order, strict=True))))
    cuts = keyed.sparkSession.createDataFrame(cuts, "source int, cuts array<struct<end: long, shard: int>>")
    blocks = keyed.groupBy(BLOCK).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("text_bytes").alias("text_bytes")
    )
    line = Window.partitionBy("source").orderBy(F.desc_nulls_last("text_bytes"), *BLOCK[1:])
    shard = Window.partitionBy("shard").orderBy(*BLOCK)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("bytes").over(line.rowsBetween(*so_far)) - F.col("bytes") / 2
    return (
        blocks.withColumn("middle", middle)
        .join(F.broadcast(cuts), "source")
        .withColumn("shard", F.filter("cuts", lambda cut: cut["end"] > F.col("middle"))[0]["shard"])
        .withColumn("before", F.sum("n").over(shard.rowsBetween(*so_far)) - F.col("n"))
        .withColumn("start", F.sum("bytes").over(shard.rowsBetween(*so_far)) - F.col("bytes"))
        .withColumn("file", F.floor(F.col("start") / FILE_BYTES))
        .withColumn("file_start", F.min("before").over(Window.partitionBy("shard", "file")))
        .select(*BLOCK, "shard", "file", "file_start")
    )
