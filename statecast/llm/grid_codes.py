"""Short codes for vectors, found through memoised grid cells.

A vector is cut into equal parts, and each part gets the number of the nearest entry in that
part's codebook. Most entries are out of the question for a whole region at once: a part falls
into a cell of a coarse grid, and an entry whose smallest distance to the cell's box exceeds another
one's largest can be nearest to nothing in it. The entries left are remembered for the cell, so each
part is compared with those few alone, in whole numbers and thus exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm.words import mix
from statecast.storage import stage_table

#: Components are rounded down to this fraction of one.
SCALE = 256

#: Largest rounded component; larger ones are held here, so that squared distances fit 64 bits.
LARGEST = 1 << 28

#: Cells remembered for each part in one task. Beyond that the task starts afresh, at no change of results.
CELLS = 100_000

#: Parts whose distances are computed at once.
BLOCK = 16_384


class Cells:
    """Nearest entries of one codebook, looked up by grid cell."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        between = ((entries[:, None].astype(float) - entries) ** 2).sum(axis=2)
        apart = np.sqrt(between[between > 0])
        # Boxes about half as wide as the entries lie apart: few entries remain, and many parts share a box.
        width = np.quantile(apart, 0.05) / 2 / np.sqrt(entries.shape[1]) if len(apart) else 1.0
        self.shift = max(0, int(np.log2(max(width, 1.0))))
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.corners = np.zeros((0, self.entries.shape[1]), dtype=np.int64)
        self.near = np.zeros((0, len(self.entries)), dtype=bool)

    def undominated(self, corners: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of each cell."""
        low = (corners << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        below, above = low - self.entries, self.entries - high
        closest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return closest <= farthest.min(axis=1, keepdims=True)

    def rows_of(self, corners: np.ndarray) -> np.ndarray:
        """The remembered row of each cell; cells met for the first time are added."""
        hashes = np.zeros(len(corners), dtype=np.uint64)
        for axis in corners.T:
            hashes = mix(hashes + axis.astype(np.uint64))
        distinct, first = np.unique(hashes, return_index=True)
        new = first[~np.isin(distinct, self.hashes)]
        if len(new):
            if len(self.hashes) + len(new) > CELLS:
                self.forget()
                new = first
            order = np.argsort(np.concatenate([self.hashes, hashes[new]]), kind="stable")
            self.hashes = np.concatenate([self.hashes, hashes[new]])[order]
            self.near = np.concatenate([self.near, self.undominated(corners[new])])[order]
            self.corners = np.concatenate([self.corners, corners[new]])[order]
        return np.searchsorted(self.hashes, hashes)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry; the lower number wins a tie."""
        found = [self._nearest(parts[i : i + BLOCK]) for i in range(0, len(parts), BLOCK)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        corners = parts >> self.shift
        rows = self.rows_of(corners)
        near = self.near[rows]
        # Two cells that share a hash: the one that came second compares all entries.
        near[(self.corners[rows] != corners).any(axis=1)] = True
        part, entry = np.nonzero(near)
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(part, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        ties = np.where(distance == least[part], entry, len(self.entries))
        return np.minimum.reduceat(ties, starts), least


def whole_numbers(column: pa.Array, parts: int) -> np.ndarray:
    """Rounded components as rows x parts x components of a part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rounded = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return rounded.reshape(len(column), parts, -1)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor empty and holds only finite numbers, all of the commonest length."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.filter(value.isNotNull() & (F.size(value) > 0) & finite)
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("embedding") == (common["n"] if common else 0))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as parts x entries x components, fitted on every row that ``sound_vectors`` gave.

    They start as the parts of the rows with the smallest ``vec_id`` and move ``rounds`` times to the mean,
    rounded down, of what is nearest to them. An entry nearest to nothing stays. With fewer rows than
    ``entries``, the codebooks are as short as the table; with none, they are empty.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    start = first.select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(start):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    if len(start[0]) % parts:
        raise ValueError(f"vectors of {len(start[0])} components cannot be cut into {parts} equal parts")
    books = whole_numbers(start, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        # One row for each number of a codebook, and one for each count.
        sums = np.zeros((parts, books.shape[1], books.shape[2] + 1), dtype=np.int64)
        summed = vectors.select("embedding").mapInArrow(_sums(books), "place int, total long")
        for row in summed.groupBy("place").agg(F.sum("total").alias("total")).collect():
            sums.flat[row["place"]] = row["total"]
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def _sums(books: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book) for book in books]
        parts, entries, width = books.shape
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            values = whole_numbers(batch.column(0), parts)
            for p in range(parts if len(values) else 0):
                nearest, _ = cells[p].nearest(values[:, p])
                np.add.at(sums[p, :, :-1], nearest, values[:, p])
                sums[p, :, -1] += np.bincount(nearest, minlength=entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums.flat[used])], ["place", "total"])

    return add


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The columns of ``vectors`` but ``embedding``, with ``code`` (one byte for each part) and squared ``error``.

    ``vectors`` must come from ``sound_vectors``. Columns that are already called ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    fields = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book) for book in books]
        for batch in batches:
            codes = np.zeros((batch.num_rows, len(books)), dtype=np.uint8)
            error = np.zeros(batch.num_rows, dtype=np.int64)
            if batch.num_rows:
                values = whole_numbers(batch.column("embedding"), len(books))
                for p, cell in enumerate(cells):
                    codes[:, p], distance = cell.nearest(values[:, p])
                    error += distance
            code = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(len(books)), batch.num_rows, [None, pa.py_buffer(codes.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), code.cast(pa.binary()), pa.array(error)], [*kept, "code", "error"]
            )

    return vectors.select(*kept, "embedding").mapInArrow(encode, ", ".join([*fields, "code binary", "error long"]))


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with the ``embedding`` that each code stands for."""
    entries = F.lit([[[float(x) / SCALE for x in entry] for entry in book] for book in books.tolist()])

    def entry(part: int) -> Column:
        number = F.conv(F.hex(F.substring("code", part + 1, 1)), 16, 10).cast("int")
        return entries[part][number]

    return codes.withColumn("embedding", F.flatten(F.array(*(entry(p) for p in range(len(books))))))


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` in 16 parts, with their errors and a checksum of the codebooks."""
    vectors = sound_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    books = fit_codebooks(vectors)
    coded = stage_table(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
