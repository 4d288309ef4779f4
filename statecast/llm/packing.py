"""Training sequences of binary lengths, none of which crosses a document.

A document of n tokens is cut into as many full sequences as it fills and, from the rest,
one piece for each binary digit of its length, longest first. Every piece is a sequence of
its own whose length is a power of two. Sequences of one length form a bucket: they stand together in
each partition and have consecutive numbers there, so batches are drawn from one bucket without any
padding, and a reader that asks for one length skips the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm import byte_bpe
from statecast.llm.words import blocks


def binary_lengths(n_tokens: int, longest: int) -> np.ndarray:
    """Lengths of a document's pieces: ``longest`` as often as it fits, then falling powers of two."""
    whole, rest = divmod(n_tokens, longest)
    digits = [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]
    return np.array([longest] * whole + digits, dtype=np.int64)


def pack_documents(
    docs: DataFrame, longest: int = 2048, end_id: int = 1, tokenizer: str | None = None
) -> DataFrame:
    """One row per sequence, with its ids as little-endian unsigned 32-bit integers in ``ids``.

    ``longest`` must be a power of two. ``end_id`` closes each document, so an empty or null
    text gives one sequence of length 1. Rows with equal or null ``doc_id`` are packed one by
    one. Other columns of ``docs`` are ignored. An empty table gives no sequences.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            encoded = byte_bpe.encode_texts(batch.column("text").to_pylist(), tokenizer)
            sizes = np.array([len(ids) + 1 for ids in encoded], dtype=np.int64)
            lengths = [binary_lengths(n, longest) for n in sizes]
            row = np.repeat(np.arange(len(sizes)), [len(x) for x in lengths])
            length = np.concatenate(lengths)
            # Pieces lie one after another, so their bounds are bounds in all ids of the block.
            ends = np.cumsum(length)
            first = (np.cumsum(sizes) - sizes)[row]
            end = np.array([end_id], dtype="<u4")
            ids = np.concatenate([part for e in encoded for part in (e, end)]).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(ends - length - first),
                    pa.array(length),
                    pa.array(sizes[row]),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(length),
                        [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)],
                    ),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema).sortWithinPartitions("length")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token of ``documents`` went: pieces with a checksum of their ids."""
    return describe_sequences(pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet")))


def describe_sequences(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
