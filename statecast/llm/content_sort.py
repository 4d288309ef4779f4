"""Exact duplicates found by sorting the texts themselves.

Sampled splitters range-partition the rows by the first bytes of the text, a hash of the
whole text, and the id; each partition is sorted on disk if need be, and each row is
compared in full with its neighbour. The splitters include the id, so copies of one text may
span many partitions, however many there are. Only a partition's first and last group can do
that; those few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.storage import stage_table

#: Leading characters that order the texts; the rest is ordered by hash.
LEAD = 32


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when all bytes are; a null text counts as empty. Of equal texts, the row
    with the smallest or largest ``doc_id`` stays (``keep``). A row without an id stays only if
    no other has one, and of rows with the same id one stays. Other columns are ignored, and an
    empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    doc_id = F.col("doc_id")
    first_kept = doc_id.asc_nulls_last() if keep == "smallest" else doc_id.desc_nulls_last()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("lead", F.substring("text", 1, LEAD)).withColumn("hash", F.xxhash64("text"))
    ordered = rows.repartitionByRange("lead", "hash", first_kept).sortWithinPartitions(
        "lead", "hash", "text", first_kept
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, keep_id {id_type}, group_size long, kept boolean,"
        " text_sha256 string, part int, at_edge boolean"
    )
    marked = stage_table(
        ordered.select("doc_id", "text").mapInArrow(_compare_neighbours, schema), "content-sort"
    )
    # At most two groups of each partition, so this is small at any size.
    edges = (
        marked.filter("at_edge and kept")
        .groupBy("text_sha256")
        .agg(
            F.sum("group_size").alias("whole_size"),
            F.min(F.struct("part", "keep_id")).alias("first"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    split = F.col("parts").isNotNull()
    return marked.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id",
        F.when(split, F.col("first.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & (~split | (F.col("part") == F.col("first.part")))).alias("kept"),
        "text_sha256",
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition; the first row of each is the one to keep."""
    part = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []  # the group that the next batch may go on with
    open_text: str | None = None
    n_groups = 0

    def described(ids: pa.Array, starts: np.ndarray, texts: list[str], first_at_edge: bool, last_at_edge: bool):
        sizes = np.diff(np.append(starts, len(ids)))
        row = np.repeat(np.arange(len(starts)), sizes)
        kept = np.zeros(len(ids), dtype=bool)
        kept[starts] = True
        edge = np.zeros(len(starts), dtype=bool)
        edge[0] |= first_at_edge
        edge[-1] |= last_at_edge
        digests = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])
        return pa.RecordBatch.from_arrays(
            [
                ids,
                ids.take(pa.array(starts[row])),
                pa.array(sizes[row]),
                pa.array(kept),
                digests.take(pa.array(row)),
                pa.array(np.full(len(ids), part, dtype=np.int32)),
                pa.array(edge[row]),
            ],
            names=["doc_id", "keep_id", "group_size", "kept", "text_sha256", "part", "at_edge"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column("doc_id"), batch.column("text")
        new = np.ones(len(ids), dtype=bool)
        new[0] = texts[0].as_py() != open_text
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if not len(starts):
            open_ids.append(ids)
            continue
        if open_text is not None:
            whole = pa.concat_arrays([*open_ids, ids[: starts[0]]])
            yield described(whole, np.array([0]), [open_text], n_groups == 0, False)
            n_groups += 1
        last = int(starts[-1])
        if len(starts) > 1:
            done = starts[:-1]
            yield described(
                ids[starts[0] : last], done - starts[0], texts.take(pa.array(done)).to_pylist(), n_groups == 0, False
            )
            n_groups += len(done)
        open_ids, open_text = [ids[last:]], texts[last].as_py()
    if open_text is not None:
        yield described(pa.concat_arrays(open_ids), np.array([0]), [open_text], n_groups == 0, True)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical ``documents``; the one with the largest id stays."""
    return mark_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), keep="largest")
