"""Remove passages that repeat an earlier document, found by doubling the compared length.

A window of the wanted length can repeat only if each shorter run of words within it does. So the
first level compares short runs, and of those only one for each window: the run with the least
hash, which is the same wherever the window occurs. Windows whose run occurs in one document alone are
dropped. The others are compared by runs of twice the length, and so on, until none is
left or the whole windows are compared.

At each level hashes travel to the task that compares them as arrays, not as rows. A batch sends a
hash once however many of its documents have it, so a very common passage stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statecast.llm.words import Words, blocks, find_words, hash_groups, whole_windows, window_hashes

#: Words of the shortest runs compared.
SHORTEST = 7

#: Stands for a missing id, and so counts as the largest.
_LAST = np.iinfo(np.int64).max

_PACKED = "confirmed boolean, part int, hashes binary, docs binary"


def levels(window: int) -> list[int]:
    """Lengths to compare: each about half of the next, the last one whole windows."""
    out = [window]
    while out[0] > SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def least_run(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its start, its document, and the least hash of the runs of words within it."""
    starts, docs = whole_windows(words.doc_offsets, window)
    least, reach, wanted = window_hashes(words.hashes, run), 1, window - run + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    return starts, docs, least[starts]


def _survivors(docs: np.ndarray, least: np.ndarray, repeated: pa.Array) -> np.ndarray:
    """Which windows have a run that was found repeated in their document."""
    alive = np.zeros(len(docs), dtype=bool)
    bounds = np.searchsorted(docs, np.arange(len(repeated) + 1))
    for i, hashes in enumerate(repeated):
        if hashes.is_valid and bounds[i] < bounds[i + 1]:
            own = slice(bounds[i], bounds[i + 1])
            alive[own] = np.isin(least[own], np.frombuffer(hashes.as_buffer(), dtype=np.uint64))
    return alive


def _repeats(
    source: DataFrame, runs: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], earlier: bool, parts: int
) -> DataFrame:
    """Hashes by document (``key, repeated``) that another document has too, or a smaller one if ``earlier``.

    Hashes are compared in ``parts`` groups, each of which a task holds in memory.
    """

    def pack(confirmed: bool, target: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        part = (target.astype(np.uint64) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        full = np.flatnonzero(np.diff(cuts))
        cut = lambda x: pa.array([x[order[cuts[p] : cuts[p + 1]]].tobytes() for p in full], pa.binary())
        columns = [pa.array([confirmed] * len(full), pa.bool_()), pa.array(full.astype(np.int32)), cut(hashes), cut(docs)]
        return pa.RecordBatch.from_arrays(columns, names=["confirmed", "part", "hashes", "docs"])

    def compare(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted hashes and documents, which of them are repeated, and each hash's first and last place."""
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        first = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        last = np.append(first[1:], True)[: len(hashes)]
        group = np.cumsum(first) - 1
        least, most = docs[first][group], docs[last][group]
        return hashes, docs, docs > least if earlier else least < most, first, last

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(block) for block in blocks(batch)]
            if not found:
                continue
            hashes, docs, repeated, first, last = compare(*(np.concatenate(x) for x in zip(*found, strict=True)))
            # What the batch itself shows needs no comparison, but others must learn of it.
            yield pack(True, docs[repeated], hashes[repeated], docs[repeated])
            asked = first if earlier else first | last
            yield pack(False, hashes[asked] >> np.uint64(20), hashes[asked], docs[asked])

    def joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[column].to_pylist()), dtype=dtype)

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py():
            return table
        hashes, docs, repeated, *_ = compare(joined(table, "hashes", np.uint64), joined(table, "docs", np.int64))
        return pa.Table.from_batches([pack(True, docs[repeated], hashes[repeated], docs[repeated])])

    def collect(table: pa.Table) -> pa.Table:
        hashes, docs = joined(table, "hashes", np.uint64), joined(table, "docs", np.int64)
        order = np.lexsort((hashes, docs))
        hashes, docs = hashes[order], docs[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))[: len(docs)]
        hashes, docs = hashes[new], docs[new]
        keys, starts = np.unique(docs, return_index=True)
        ends = np.append(starts[1:], len(docs))
        lists = [hashes[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
        return pa.table({"key": keys, "repeated": pa.array(lists, pa.binary())})

    settled = source.mapInArrow(spread, _PACKED).groupBy("confirmed", "part").applyInArrow(settle, _PACKED)
    return settled.groupBy("part").applyInArrow(collect, "key long, repeated binary")


def remove_repeats(docs: DataFrame, window: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, kept, n_words, n_removed`` and the columns named in ``carry``.

    Removes each word that lies in ``window`` consecutive words which also occur in a document with a
    smaller ``doc_id``, a whole number. ``kept`` has the other words, joined by single spaces. Windows are
    judged on the texts as given. A null text has no words. A row without id counts as the last
    document; rows with equal ids do not repeat each other. An empty table gives no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("key")
    texts = docs.select("doc_id", key, F.coalesce("text", F.lit("")).alias("text"), *carry)
    lengths = levels(window)

    def first_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(batch.column("text"))
        _, owner, least = least_run(words, window, lengths[0])
        # Neighbouring windows mostly share their least run.
        new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[: len(least)]
        return least[new], batch.column("key").to_numpy()[owner[new]]

    def longer_runs(known: int, length: int) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
        def runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            words = find_words(batch.column("text"))
            _, owner, least = least_run(words, window, known)
            alive = _survivors(owner, least, batch.column("repeated"))
            longer = least_run(words, window, length)[2]
            return longer[alive], batch.column("key").to_numpy()[owner[alive]]

        return runs

    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = hash_groups(docs.sparkSession, n_bytes // 8)  # words are seldom shorter, and fewer runs than words are sent
    repeated = _repeats(texts, first_runs, len(lengths) == 1, parts)
    for known, length in zip(lengths, lengths[1:], strict=False):
        repeated = _repeats(texts.join(repeated, "key"), longer_runs(known, length), length == window, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words = find_words(batch.column("text"))
            starts, owner, whole = least_run(words, window, window)
            hit = starts[_survivors(owner, whole, batch.column("repeated"))]
            covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + window, -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed = np.diff(np.append(0, np.cumsum(gone))[words.doc_offsets])
            kept = []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                parts = text.split()  # of bytes: at the same white space as above
                if removed[i]:
                    mine = gone[words.doc_offsets[i] : words.doc_offsets[i + 1]].tolist()
                    parts = [w for w, drop in zip(parts, mine, strict=True) if not drop]
                kept.append(b" ".join(parts))
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string())]
            columns += [pa.array(words.counts), pa.array(removed), *(batch.column(c) for c in carry)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = docs.select("doc_id", *carry).schema
    added = StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long")
    schema = StructType([schema.fields[0], *added.fields, *schema.fields[1:]])
    return texts.join(repeated, "key", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of ``documents`` without 13-word runs of earlier ones."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
