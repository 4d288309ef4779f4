"""Toxicity of texts from a recurrent network over all their overlapping windows.

Each word enters the network with what its letters and the whole word say: how much more often its runs
of letters, and the word itself, occur in toxic training texts than in others. Gated recurrent
units read a window in both directions, attention weighs their states, and the window that looks most toxic
gives the score of the text. The network is trained with numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm.words import Words, blocks, find_words, mix

#: Bounded sample of labelled rows of each class that the model is trained on.
SAMPLE_ROWS = 1_000

#: Words of a window, and words from one window to the next.
WINDOW, STEP = 32, 16

HIDDEN = 8
INPUTS = 3
WORD_BUCKETS, LETTER_BUCKETS = 1 << 18, 1 << 18

LEAST_TEXTS = 3

#: Windows read at a time.
_CHUNK = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def letter_runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the runs of four bytes in each chosen word and its edges, and where each word's begin."""
    length = words.ends[which] - words.starts[which]
    padded = np.maximum(length + 2, 4)
    ends = np.cumsum(padded)
    letters = np.full(int(ends[-1]) + 3 if len(ends) else 3, ord(" "), dtype=np.uint32)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    letters[np.repeat(ends - padded + 1, length) + within] = words.data[np.repeat(words.starts[which], length) + within]
    runs = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    counts = padded - 3
    first = np.cumsum(counts) - counts
    at = np.repeat(ends - padded, counts) + np.arange(counts.sum()) - np.repeat(first, counts)
    return (mix(runs[at]) % np.uint64(LETTER_BUCKETS)).astype(np.int64), first


def window_bounds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; they cover each text, and one without words has an empty one."""
    n = words.counts
    per_text = 1 + np.maximum(0, -(-(n - WINDOW) // STEP))
    text = np.repeat(np.arange(len(n)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = within * STEP
    return words.doc_offsets[:-1][text] + start, np.minimum(WINDOW, n[text] - start), text


@dataclass
class Network:
    """Evidence of words and letters, and the weights of the recurrent units, attention and output."""

    word_evidence: np.ndarray
    letter_evidence: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def inputs(self, words: Words) -> np.ndarray:
        """Word evidence, and greatest and mean letter evidence, for each word."""
        _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if not len(first):
            return np.zeros((0, INPUTS), dtype=np.float32)
        runs, starts = letter_runs(words, first)
        letters = self.letter_evidence[runs]
        counts = np.diff(np.append(starts, len(runs)))
        word = self.word_evidence[(words.hashes[first] % np.uint64(WORD_BUCKETS)).astype(np.int64)]
        greatest = np.maximum.reduceat(letters, starts)
        return np.stack([word, greatest, np.add.reduceat(letters, starts) / counts], axis=1)[back].astype(np.float32)

    def read(self, inputs: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logits of windows (``inputs``: windows x WINDOW x INPUTS, zero beyond ``length``), and all states."""
        w, n = self.weights, len(inputs)
        live = np.arange(WINDOW) < length[:, None]
        states, kept = np.zeros((WINDOW, n, 2 * HIDDEN), dtype=np.float32), {}
        for side, order in (("f", range(WINDOW)), ("b", reversed(range(WINDOW)))):
            mine = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, 2 * HIDDEN)
            given = inputs.transpose(1, 0, 2) @ w[side + "x"] + w[side + "0"]
            h = np.zeros((n, HIDDEN), dtype=np.float32)
            for t in order:
                past = h @ w[side + "h"]
                gates = _sigmoid(given[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
                kept[side, t] = (h, past, keep, reset, new)
                h = np.where(live[:, t, None], keep * h + (1 - keep) * new, h)
                states[t, :, mine] = h
        weight = np.where(live.T, states @ w["attend"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight = weight * live.T / np.maximum((weight * live.T).sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return pooled @ w["out"] + w["bias"][0], {"live": live, "states": states, "weight": weight, "pooled": pooled, **kept}

    def gradients(self, inputs: np.ndarray, seen: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative by each logit."""
        w, live, states, weight = self.weights, seen["live"], seen["states"], seen["weight"]
        out = {k: np.zeros_like(x) for k, x in w.items()}
        out["out"], out["bias"] = seen["pooled"].T @ error, np.array([error.sum()])
        by_state = states @ w["out"]
        by_weight = weight * (by_state - (weight * by_state).sum(axis=0)) * error
        out["attend"] = np.tensordot(by_weight, states, axes=([0, 1], [0, 1]))
        grad = weight[:, :, None] * (error[:, None] * w["out"]) + by_weight[:, :, None] * w["attend"]
        for side, order in (("f", reversed(range(WINDOW))), ("b", range(WINDOW))):
            mine = slice(0, HIDDEN) if side == "f" else slice(HIDDEN, 2 * HIDDEN)
            later = np.zeros((len(inputs), HIDDEN))
            for t in order:
                h, past, keep, reset, new = seen[side, t]
                total = later + grad[t, :, mine]
                here = total * live[:, t, None]
                by_new = here * (1 - keep) * (1 - new**2)
                by_keep = here * (h - new) * keep * (1 - keep)
                by_reset = by_new * past[:, 2 * HIDDEN :] * reset * (1 - reset)
                given = np.hstack([by_keep, by_reset, by_new])
                recurrent = np.hstack([by_keep, by_reset, by_new * reset])
                out[side + "x"] += inputs[:, t].T @ given
                out[side + "0"] += given.sum(axis=0)
                out[side + "h"] += h.T @ recurrent
                later = total * ~live[:, t, None] + here * keep + recurrent @ w[side + "h"].T
        return out

    def logits(self, inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Logits of windows given by their first word and length."""
        inputs = np.vstack([inputs, np.zeros((WINDOW, INPUTS), dtype=np.float32)])
        out = [np.zeros(0)]
        for i in range(0, len(start), _CHUNK):
            rows, sizes = start[i : i + _CHUNK], length[i : i + _CHUNK]
            out.append(self.read(cut_windows(inputs, rows, sizes), sizes)[0])
        return np.concatenate(out)


def cut_windows(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Inputs of each window, zero beyond its end."""
    at = np.arange(WINDOW)
    return inputs[np.minimum(start[:, None] + at, len(inputs) - 1)] * (at < length[:, None])[:, :, None]


def evidence(feature: np.ndarray, text: np.ndarray, toxic: np.ndarray, buckets: int) -> np.ndarray:
    """Log-odds of a toxic text given each feature, drawn towards 0 where few texts have it.

    A feature of fewer than ``LEAST_TEXTS`` texts says nothing: it would only name the texts learnt from.
    """
    feature, text = np.divmod(np.unique(feature * len(toxic) + text), max(1, len(toxic)))
    bad = np.bincount(feature, weights=toxic[text], minlength=buckets)
    all_ = np.bincount(feature, minlength=buckets)
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((all_ - bad + 0.5) / (len(toxic) - toxic.sum() + 1))
    return np.where(all_ >= LEAST_TEXTS, odds * all_ / (all_ + 4), 0).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 3, epochs: int = 6, seed: int = 5) -> Network:
    """Fit a network to texts and their labels.

    A label holds for a text, not for each window. So each round learns from the window of each text that
    looks most toxic so far, and from one other window of each text that is not toxic.
    """
    random = np.random.default_rng(seed)
    parts = [find_words(b.column("text"), lower=True) for b in blocks(pa.RecordBatch.from_arrays([texts], names=["text"]))]
    before, word, word_text, runs, run_text = 0, [], [], [], []
    for words in parts:
        owner = words.doc_of_word() + before
        word.append((words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))
        word_text.append(owner)
        distinct = np.unique(mix(words.hashes + owner.astype(np.uint64)), return_index=True)[1]
        found, starts = letter_runs(words, distinct)
        runs.append(found)
        run_text.append(np.repeat(owner[distinct], np.diff(np.append(starts, len(found)))))
        before += len(words.doc_offsets) - 1
    none = [np.zeros(0, dtype=np.int64)]
    word, word_text, runs, run_text = (np.concatenate(none + x) for x in (word, word_text, runs, run_text))
    network = Network(evidence(word, word_text, toxic, WORD_BUCKETS), evidence(runs, run_text, toxic, LETTER_BUCKETS))
    shapes = {"x": (INPUTS, 3 * HIDDEN), "h": (HIDDEN, 3 * HIDDEN), "0": (3 * HIDDEN,)}
    w = {s + k: random.normal(0, 0.3, shape) * (k != "0") for s in "fb" for k, shape in shapes.items()}
    w |= {"attend": random.normal(0, 0.3, 2 * HIDDEN), "out": random.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    network.weights = {k: x.astype(np.float32) for k, x in w.items()}

    inputs = np.vstack([*(network.inputs(p) for p in parts), np.zeros((WINDOW, INPUTS), np.float32)])
    start, length, text, words_before, texts_before = [], [], [], 0, 0
    for p in parts:
        a, n, t = window_bounds(p)
        start.append(a + words_before)
        length.append(n)
        text.append(t + texts_before)
        words_before, texts_before = words_before + len(p.starts), texts_before + len(p.doc_offsets) - 1
    start, length, text = (np.concatenate(none + x) for x in (start, length, text))
    sums = np.vstack([np.zeros(INPUTS), np.cumsum(inputs.clip(0), axis=0)])
    looks = (sums[start + length] - sums[start])[:, :2].sum(axis=1)
    slow = {k: np.zeros_like(x) for k, x in network.weights.items()}
    square, step = {k: np.zeros_like(x) for k, x in network.weights.items()}, 0
    for _ in range(rounds):
        order = np.lexsort((-looks, text))
        worst = order[np.unique(text[order], return_index=True)[1]]
        others = random.permutation(np.flatnonzero(toxic[text] == 0))[: len(worst)]
        chosen = np.concatenate([worst, others])
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(chosen), max(1, len(chosen) // 128)):
                step += 1
                given = cut_windows(inputs, start[rows], length[rows])
                logit, seen = network.read(given, length[rows])
                error = (_sigmoid(logit) - toxic[text[rows]]) / max(1, len(rows))
                for k, g in network.gradients(given, seen, error).items():
                    slow[k] = 0.9 * slow[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    change = slow[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    network.weights[k] = (network.weights[k] - 0.01 * change).astype(np.float32)
        looks = network.logits(inputs, start, length)
    return network


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and the ``score`` of its most toxic window, from 0 to 1.

    A null text or one without words is one empty window. Rows are scored one by one, whatever their ids;
    other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words = find_words(batch.column("text"), lower=True)
            start, length, text = window_bounds(words)
            logits = network.logits(network.inputs(words), start, length)
            worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(batch.num_rows)))
            columns = [batch.column("doc_id"), pa.array(_sigmoid(worst).astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``SAMPLE_ROWS`` documents of each class, picked by hash."""
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    of_class = [known.filter(F.col("toxic") == c).orderBy(by_hash, "doc_id").limit(SAMPLE_ROWS) for c in (0, 1)]
    picked = F.broadcast(of_class[0].unionByName(of_class[1]))
    table = docs.select("doc_id", "text").join(picked, "doc_id").toArrow().sort_by("doc_id")
    return table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.float64)


def held_out() -> Column:
    """The quarter of all documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels of those not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out())
    network = train(*labelled_sample(docs, labels))
    return score_texts(docs, network).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
