"""A text-quality model that needs no labels.

Several rough rules vote on each document: good, bad, or no vote. Expectation-maximisation over how often
each pattern of votes occurs estimates what each rule tends to say of good and of bad text, and how likely each pattern
is to be good text. With these as labels, a linear model over hashed word forms is trained;
it scores every document, also those on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from statecast.llm.words import blocks, find_words, mix

#: Bounded sample that the linear model is trained on; the votes are counted over all documents.
SAMPLE_ROWS = 4_000

#: Hash buckets of word forms.
BUCKETS = 1 << 12

#: Added to a text's number of words, so that a few words weigh little.
FEW_WORDS = 10

#: Log-odds of good text when there is nothing to judge.
DOUBT = 1.5

#: Quality below which a text is called bad. Clean short texts come down to about 0.3.
REJECTED = 0.2

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_LETTER = _UPPER | _LOWER | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))

#: Each rule: a share that is measured, good below the first bound, bad above the second. They overlap, so that
#: more than one knows each kind of bad text; what only one sees, nothing could confirm.
RULES = {
    "capitals": (0.25, 0.60),  # capitals among plain letters
    "capitalised": (0.10, 0.50),  # words of two letters or more without a small one
    "repeated": (0.08, 0.25),  # words equal to the word before
    "again": (0.12, 0.25),  # words equal to the one before the last
    "wordless": (0.05, 0.20),  # words without letter or digit
    "shouted": (0.05, 0.30),  # words that end in two symbols
    "decorated": (0.05, 0.30),  # words that end in three
}


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes of the rules (1, -1 or 0) by text, hash buckets of every word's forms, and the texts' bounds."""
    words = find_words(texts)
    bounds, data = words.doc_offsets, words.data

    def per_word(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[data]))
        return total[words.ends] - total[words.starts]

    def per_text(x: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(x))
        return total[bounds[1:]] - total[bounds[:-1]]

    letters, digits, length = per_word(_LETTER), per_word(_DIGIT), words.ends - words.starts
    upper, lower = per_word(_UPPER), per_word(_LOWER)
    symbol = ~(_LETTER | _DIGIT)
    place = np.arange(len(length)) - np.repeat(bounds[:-1], words.counts)

    def as_before(distance: int) -> np.ndarray:
        same = place >= distance
        same[distance:] &= words.hashes[distance:] == words.hashes[:-distance]
        return same

    def ends_in_symbols(n: int) -> np.ndarray:
        out = length > n
        for i in range(1, n + 1):
            out &= symbol[data[np.maximum(words.ends - i, 0)]]
        return out

    repeated = as_before(1)
    one = np.ones(len(length), dtype=np.int64)
    shares = {
        "capitals": (upper, upper + lower),
        "capitalised": ((upper > 1) & (lower == 0), one),
        "repeated": (repeated, one),
        "again": (as_before(2), one),
        "wordless": (letters + digits == 0, one),
        "shouted": (ends_in_symbols(2), one),
        "decorated": (ends_in_symbols(3), one),
    }
    votes = []
    for rule, (good, bad) in RULES.items():
        part, whole = map(per_text, shares[rule])
        share = part / np.maximum(whole, 1)
        votes.append(np.where((whole < 5), 0, np.where(share < good, 1, np.where(share > bad, -1, 0))))
    # A word's forms: how it is written rather than which word it is, in full and in part.
    last = data[words.ends - 1].astype(np.int64) if len(length) else length
    last = np.where(_LETTER[last], 0, last)
    form = np.minimum(upper, 3) + 4 * np.minimum(length - letters - digits, 4) + 20 * np.minimum(digits, 3)
    full = (form + 80 * repeated + 160 * np.minimum(length, 15)) * 256 + last
    forms = mix(np.stack([full, -1 - form, -1000 - repeated])) % np.uint64(BUCKETS)
    return np.stack(votes, axis=1).astype(np.int8), forms.astype(np.int32), bounds


def trust_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """What each rule says of good and of bad text, and the probability of good text for each pattern.

    The first result holds the probability of each vote (-1, 0, 1) by kind of text and rule. A rule for one kind
    of bad text calls most other bad text good, so its two kinds of error must be told apart.
    """
    votes = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    says = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        says = np.einsum("kp,prv->krv", weights, votes) + 0.01
        says /= says.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = np.einsum("prv,krv->kp", votes, np.log(says)) + np.log(prior)[:, None]
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return says, good


def _fill_shares(shares: np.ndarray, forms: np.ndarray, bounds: np.ndarray) -> None:
    """Put the share of each word form in each text into the rows of ``shares``."""
    for i, row in enumerate(shares):
        mine = forms[:, bounds[i] : bounds[i + 1]]
        row += np.bincount(mine.ravel(), minlength=BUCKETS) / (mine.shape[1] + FEW_WORDS)


def train(shares: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model of the shares; texts of both kinds weigh the same."""
    cost = np.where(good > 0.5, 1 / max((good > 0.5).sum(), 1), 1 / max((good <= 0.5).sum(), 1))
    cost = cost / cost.sum()
    weights, speed = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(shares @ weights + DOUBT, -30, 30))) - good
        speed = 0.9 * speed + (error * cost).astype(np.float32) @ shares + np.float32(1e-5) * weights
        weights -= np.float32(4) * speed
    return weights


def add_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their ``quality`` (0 to 1) and ``good``, false below ``REJECTED``.

    A null text or one without words has nothing against it and counts as good. Rows are judged one by one,
    whatever their ids; columns called ``quality`` or ``good`` are replaced, and an empty table stays empty.
    """
    texts = docs.select("text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.concatenate([measure(b.column("text"))[0] for b in blocks(batch)] or [np.zeros((0, len(RULES)))])
            patterns, counts = np.unique(votes, axis=0, return_counts=True)
            columns = [pa.array(x.astype(np.int32)) for x in patterns.T] + [pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=[*RULES, "n"])

    schema = ", ".join(f"{rule} int" for rule in RULES) + ", n long"
    # Three votes and seven rules: at most 2,187 patterns.
    counted = texts.mapInArrow(vote, schema).groupBy(*RULES).agg(F.sum("n").alias("n")).toPandas()
    counted = counted.sort_values([*RULES], ignore_index=True)
    patterns = counted[[*RULES]].to_numpy()
    _, good = trust_rules(patterns, counted["n"].to_numpy())
    known = {tuple(p): g for p, g in zip(patterns.tolist(), good, strict=True)}

    n = max(1, int(counted["n"].sum()))
    # Rows are picked by a hash of id and text: from the whole table, the same in each run, and copies one by one.
    by_hash = F.xxhash64("doc_id", "text")
    picked = F.pmod(by_hash, F.lit(1 << 20)) < min(1.0, 2 * SAMPLE_ROWS / n) * (1 << 20)
    first = docs.select("doc_id", "text").filter(picked).orderBy(by_hash, "doc_id", "text").limit(SAMPLE_ROWS)
    sample = first.toArrow()["text"].combine_chunks()
    shares, labels = np.zeros((len(sample), BUCKETS), np.float32), []
    for block in blocks(pa.RecordBatch.from_arrays([pa.array(sample)], names=["text"])):
        votes, forms, bounds = measure(block.column("text"))
        _fill_shares(shares[len(labels) : len(labels) + len(votes)], forms, bounds)
        labels += [known.get(tuple(v), 0.5) for v in votes.tolist()]
    weights = train(shares, np.array(labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            _, forms, bounds = measure(batch.column("text"))
            total = np.append(0, np.cumsum(weights[forms].sum(axis=0)))
            counts = np.diff(bounds)
            evidence = (total[bounds[1:]] - total[bounds[:-1]]) / (counts + FEW_WORDS) + DOUBT
            quality = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
            columns = [*batch.columns, pa.array(quality), pa.array(quality >= REJECTED)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "quality", "good"])

    docs = docs.drop("quality", "good")
    schema = StructType([*docs.schema.fields, StructField("quality", DoubleType()), StructField("good", BooleanType())])
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return add_quality(docs.select("doc_id", "text")).drop("text")
