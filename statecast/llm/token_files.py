"""Token ids on disk as directly addressable codes.

An id is split into chunks of 8 bits. The low chunks of all ids form the first level; a
bitmap marks the ids that go on, and only their next chunks form the second level, and so
on. A directory of running counts over each bitmap tells where an id's next chunk lies, so any
token is read on its own, without decoding those before it.

The levels are columns of Parquet rows, one row for each segment of whole documents. Any
store that Spark can write then takes them, and Spark's commit protocol covers lost executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm import byte_bpe
from statecast.llm.words import blocks
from statecast.storage import stage_table

#: Bits of a bitmap between two entries of its directory.
RANK_BITS = 512

_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.int64)


@dataclass
class AddressableCodes:
    """Ids as levels of chunks: bytes, continuation bitmaps and rank directories."""

    chunks: list[np.ndarray]
    more: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableCodes:
        out = cls([], [], [])
        rest = ids.astype(np.uint32)
        while len(rest):
            out.chunks.append(rest.astype(np.uint8))
            rest = rest >> 8
            goes_on = rest > 0
            bits = np.packbits(goes_on, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))
            per_block = _ONES[bits].reshape(-1, RANK_BITS // 8).sum(axis=1)
            out.more.append(bits)
            out.ranks.append((np.cumsum(per_block) - per_block).astype(np.uint32))
            rest = rest[goes_on]
        return out

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions, in any order."""
        ids = np.zeros(len(positions), dtype=np.uint32)
        which, at = np.arange(len(positions)), positions.astype(np.int64)
        for level, (chunks, more, ranks) in enumerate(zip(self.chunks, self.more, self.ranks, strict=True)):
            ids[which] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            goes_on = (more[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            which, at = which[goes_on], at[goes_on]
            if not len(at):
                break
            at = ranks[at // RANK_BITS] + self._ones_before(more, at)
        return ids

    def between(self, start: int, end: int) -> np.ndarray:
        """The ids of one run; each level is read from where the directory says it goes on."""
        ids = np.zeros(end - start, dtype=np.uint32)
        which = np.arange(end - start)
        for level, (chunks, more, ranks) in enumerate(zip(self.chunks, self.more, self.ranks, strict=True)):
            ids[which] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(more[start >> 3 : (end + 7) >> 3], bitorder="little")
            goes_on = bits[start & 7 :][: end - start].astype(bool)
            which = which[goes_on]
            if not len(which):
                break
            first = np.array([start])
            start = int((ranks[first // RANK_BITS] + self._ones_before(more, first))[0])
            end = start + len(which)
        return ids

    @staticmethod
    def _ones_before(more: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Set bits between the last directory entry and each position."""
        width = RANK_BITS // 8
        inside = at % RANK_BITS
        words = more.reshape(-1, width)[at // RANK_BITS]
        whole = np.arange(width) < (inside >> 3)[:, None]
        last = np.take_along_axis(words, (inside >> 3)[:, None], axis=1)[:, 0]
        below = last & ((1 << (inside & 7)) - 1).astype(np.uint8)
        return (_ONES[words] * whole).sum(axis=1) + _ONES[below]


SEGMENT = (
    "part int, part_start long, doc_id array<{id}>, doc_end array<long>,"
    " chunks array<binary>, more array<binary>, ranks array<binary>"
)


def write_tokens(docs: DataFrame, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order; returns the segments read back.

    ``end_id`` follows each document, so a null or empty text has that id alone. Rows without
    ``doc_id`` come first, and rows with equal ones stand next to each other. ``part_start`` counts ids
    within a part of the files; parts follow one another by number. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in (b for whole in batches for b in blocks(whole)):
            encoded = byte_bpe.encode_texts(batch.column("text").to_pylist(), tokenizer)
            end = np.array([end_id], dtype=np.uint32)
            ids = np.concatenate([x for e in encoded for x in (e, end)])
            codes = AddressableCodes.encode(ids)
            row = {
                "part": part,
                "part_start": start,
                "doc_id": batch.column("doc_id").to_pylist(),
                "doc_end": np.cumsum([len(e) + 1 for e in encoded]),
                "chunks": [x.tobytes() for x in codes.chunks],
                "more": [x.tobytes() for x in codes.more],
                "ranks": [x.astype("<u4").tobytes() for x in codes.ranks],
            }
            start += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)

    arrow_id = pa.int64() if id_type == "bigint" else pa.int32() if id_type == "int" else pa.string()
    binaries = pa.list_(pa.binary())
    arrow_schema = pa.schema(
        [
            ("part", pa.int32()),
            ("part_start", pa.int64()),
            ("doc_id", pa.list_(arrow_id)),
            ("doc_end", pa.list_(pa.int64())),
            ("chunks", binaries),
            ("more", binaries),
            ("ranks", binaries),
        ]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage_table(ordered.mapInArrow(encode, SEGMENT.format(id=id_type)), "tokens")


def read_segment(row: dict) -> AddressableCodes:
    return AddressableCodes(
        [np.frombuffer(x, dtype=np.uint8) for x in row["chunks"]],
        [np.frombuffer(x, dtype=np.uint8) for x in row["more"]],
        [np.frombuffer(x, dtype="<u4") for x in row["ranks"]],
    )


def describe_tokens(segments: DataFrame) -> DataFrame:
    """Where each document's ids lie in the files, and a checksum of the ids read from there."""
    id_type = segments.schema["doc_id"].dataType.elementType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("part_start", "chunks", "more", "ranks")}
                codes = read_segment(row)
                ids = batch.column("doc_id")[i].values
                ends = batch.column("doc_end")[i].values.to_numpy()
                starts = np.append(0, ends[:-1])
                sums = [
                    zlib.crc32(codes.between(int(a), int(b)).astype("<u4").tobytes())
                    for a, b in zip(starts, ends, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(np.repeat(batch.column("part")[i].as_py(), len(ends)).astype(np.int32)),
                        pa.array(starts + row["part_start"]),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    parts = segments.select("part", F.element_at("doc_end", -1).alias("n")).groupBy("part").agg(F.sum("n"))
    before, offsets = 0, []
    for part, n in sorted(parts.collect()):  # one row per partition that wrote the files
        offsets.append((part, before))
        before += n
    spark = segments.sparkSession
    schema = f"doc_id {id_type}, part int, start long, n_tokens long, ids_crc32 long"
    return (
        segments.mapInArrow(describe, schema)
        .join(F.broadcast(spark.createDataFrame(offsets, "part int, before long")), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def read_tokens(segments: DataFrame, wanted: DataFrame) -> DataFrame:
    """Single ids from the files: ``doc_id, place, id`` for each distinct ``doc_id, place`` of ``wanted``.

    ``place`` counts from 0 within the document, whose end id is the last. Only the ids asked for are decoded, and
    only segments that hold one are opened. Places past the end and unknown or null documents give no row;
    documents that share an id all answer.
    """
    id_type = segments.schema["doc_id"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = read_segment({name: batch.column(name)[i].as_py() for name in ("chunks", "more", "ranks")})
                asked = batch.column("asked")[i].values
                ids = codes.at(asked.field("at").to_numpy())
                columns = [asked.field("doc_id"), asked.field("place"), pa.array(ids.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "id"])

    segment = ["part", "part_start"]
    starts = F.concat(F.array(F.lit(0).cast("long")), F.slice("doc_end", 1, F.size("doc_end") - 1))
    docs = segments.withColumn("doc_start", starts).select(*segment, F.inline(F.arrays_zip("doc_id", "doc_start", "doc_end")))
    places = wanted.select("doc_id", F.col("place").cast("long").alias("place")).distinct()
    at = F.col("doc_start") + F.col("place")
    asked = docs.join(places, "doc_id").filter((F.col("place") >= 0) & (at < F.col("doc_end")))
    # No more places than the segment has ids.
    asked = asked.groupBy(segment).agg(F.collect_list(F.struct("doc_id", "place", at.alias("at"))).alias("asked"))
    found = segments.select(*segment, "chunks", "more", "ranks").join(asked, segment)
    return found.mapInArrow(read, f"doc_id {id_type}, place long, id long")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` and describe what the files hold."""
    return describe_tokens(write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet")))
