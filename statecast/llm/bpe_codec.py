"""Byte-level BPE with a segment tree over the ranks of adjacent pairs.

Each piece of a text starts as its bytes. The leaves of its tree hold the merge ranks of
adjacent tokens, and the root their least value, leftmost among equals: the next merge.
A merge changes three leaves and the nodes above them. Equal pieces are encoded once per
block, and all pieces of similar length advance together as rows of one numpy matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm.byte_bpe import PIECES, load, vocabulary_file
from statecast.llm.words import blocks

_NO_MERGE = np.iinfo(np.int64).max

#: Tree nodes worked on at a time: 8 bytes each.
_TREE_NODES = 1 << 20

#: Pieces whose ids a worker remembers before it starts anew.
_REMEMBERED = 300_000


class MergeTable:
    """Merges of one vocabulary file, for whole arrays of pairs."""

    def __init__(self, path: str) -> None:
        ids, merges, self.special = load(path)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = token
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], _NO_MERGE), np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.specials = regex.compile(f"({special})") if special else None
        self.pieces = regex.compile(PIECES)
        self.forget()

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank first, then position, so that the least value is the leftmost best merge."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.ranks[found] * width + at, _NO_MERGE)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all pieces in an order of its own: that order, counts, and ids."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        none = np.zeros(0, dtype=np.int64)
        order, counts, ids = [none], [none], [none.astype(np.int32)]
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            step = max(1, _TREE_NODES // int(width))
            for i in range(0, len(rows), step):
                some = rows[i : i + step]
                tokens, alive = self._merge([pieces[r] for r in some], sizes[some], int(width))
                order.append(some)
                counts.append(alive.sum(axis=1))
                ids.append(tokens[alive].astype(np.int32))
        return np.concatenate(order), np.concatenate(counts), np.concatenate(ids)

    def _merge(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n, places = len(pieces), np.arange(width)
        alive = places < sizes[:, None]
        tokens = np.zeros((n, width + 1), dtype=np.int64)
        tokens[:, :width][alive] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NO_MERGE)
        leaves = self.leaf(tokens[:, :-1], tokens[:, 1:], places, width)
        tree[:, width:] = np.where(places < sizes[:, None] - 1, leaves, _NO_MERGE)
        level = width
        while level > 1:
            level //= 2
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        rows = np.flatnonzero(tree[:, 1] != _NO_MERGE)
        while len(rows):
            best = tree[rows, 1]
            left = best % width
            right = after[rows, left]
            following = after[rows, right]
            tokens[rows, left] = self.merged[best // width]
            alive[rows, right] = False
            after[rows, left] = following
            before[rows, np.minimum(following, width)] = left
            preceding = before[rows, left]
            joined = self.leaf(tokens[rows, left], tokens[rows, np.minimum(following, width)], left, width)
            # A first token has none before it; its own leaf then stands in and is written last.
            other = np.maximum(preceding, 0)
            tree[rows, width + right] = _NO_MERGE
            tree[rows, width + other] = self.leaf(tokens[rows, other], tokens[rows, left], other, width)
            tree[rows, width + left] = np.where(following < sizes[rows], joined, _NO_MERGE)
            nodes = np.stack([width + right, width + other, width + left])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != _NO_MERGE]
        return tokens[:, :width], alive

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids end."""
        split: list[list[str]] = []
        for text in texts:
            if not text:
                split.append([])
            elif self.specials and self.specials.search(text):
                parts = self.specials.split(text)
                split.append([p for i, x in enumerate(parts) for p in ([x] if i % 2 else self.pieces.findall(x))])
            else:
                split.append(self.pieces.findall(text))
        pieces = list(chain.from_iterable(split))
        self.learn(pieces)
        which = np.fromiter(map(self.known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        counts = self.known_counts[which]
        ends = np.cumsum(counts)
        at = np.repeat(self.known_starts[which] - ends + counts, counts) + np.arange(counts.sum())
        text_ends = np.cumsum([len(x) for x in split], dtype=np.int64)
        return self.known_ids[at], np.append(0, ends)[text_ends]

    def learn(self, pieces: list[str]) -> None:
        """Encode the pieces not met before."""
        if len(self.known) > _REMEMBERED:
            self.forget()
        new = list(set(pieces).difference(self.known, self.special))
        order, counts, ids = self.encode_pieces([p.encode() for p in new])
        self.known.update(zip([new[i] for i in order.tolist()], range(len(self.known), len(self.known) + len(new))))
        self._append(counts, ids)

    def forget(self) -> None:
        self.known = {token: i for i, token in enumerate(self.special)}
        self.known_counts = self.known_starts = np.zeros(0, dtype=np.int64)
        self.known_ids = np.zeros(0, dtype=np.int32)
        self._append(np.ones(len(self.special), dtype=np.int64), np.array([*self.special.values()], dtype=np.int32))

    def _append(self, counts: np.ndarray, ids: np.ndarray) -> None:
        starts = len(self.known_ids) + np.cumsum(counts) - counts
        self.known_starts = np.concatenate([self.known_starts, starts])
        self.known_counts = np.concatenate([self.known_counts, counts])
        self.known_ids = np.concatenate([self.known_ids, ids])


@lru_cache(maxsize=1)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids of its whole text in ``ids``, an array of integers.

    A null or empty text has no ids. The name of a special token within a text becomes that
    token. Rows with equal or null ``doc_id`` are encoded one by one; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(vocabulary_file(tokenizer))
        for batch in (b for whole in batches for b in blocks(whole)):
            ids, ends = table.encode(batch.column("text").to_pylist())
            offsets = pa.array(np.append(0, ends).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for, special tokens included.

    Bytes that are no valid UTF-8, as after a cut within a letter, become U+FFFD.
    """
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = merge_table(vocabulary_file(tokenizer)).token_bytes
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [
                    b"".join([tokens[i] for i in ids.values.to_numpy().tolist()]).decode(errors="replace")
                    for ids in batch.column("ids")
                ]
                columns = [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "text"])

    schema = f"doc_id {id_type}, ids array<int>, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
