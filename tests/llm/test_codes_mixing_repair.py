"""Vector codes, source mixing and conversation repair against plain Python versions on rows made up for the tests."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from statecast.llm import grid_codes, mixing, role_repair


def _plain_codebooks(values, parts, entries, rounds):
    """Codebooks, codes and errors with every part compared with every entry."""
    cut = np.floor(values.astype(float) * 256).astype(np.int64).reshape(len(values), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    distances = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        nearest = distances().argmin(axis=2)
        for p in range(parts):
            for e in set(nearest[:, p]):
                inside = cut[nearest[:, p] == e, p]
                books[p, e] = inside.sum(axis=0) // len(inside)
    return books, distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)


@pytest.mark.parametrize("n_rows", [1, 20, 900])
def test_vector_codes(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    values = (rng.normal(size=(n_rows, 12)) * rng.choice([0.05, 0.3, 20], size=(n_rows, 1))).astype(np.float32)
    values[n_rows // 2 :: 7] = values[0]  # copies, so that entries tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(2000, None, "x"), (2001, [float("nan")] * 12, "x"), (2002, [None] * 12, "x"), (2003, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(3)
    sound = grid_codes.sound_vectors(vectors)
    books = grid_codes.fit_codebooks(sound, parts=4, entries=32)
    plain, codes, errors = _plain_codebooks(values, 4, 32, 2)
    assert (books == plain).all()
    coded = grid_codes.encode_vectors(sound, books)
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {i: (codes[i].tolist(), errors[i]) for i in range(n_rows)}
    for r in grid_codes.decode_vectors(coded, books).collect():
        assert r.embedding == (plain[range(4), codes[r.vec_id]].ravel() / 256).tolist()


def test_cells_that_share_a_hash_compare_all_entries(monkeypatch):
    monkeypatch.setattr(grid_codes, "mix", lambda x: x * np.uint64(0))
    rng = np.random.default_rng(3)
    entries, parts = rng.integers(-500, 500, (40, 3)), rng.integers(-600, 600, (300, 3))
    number, distance = grid_codes.Cells(entries).nearest(parts)
    expected = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (number == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()


def test_targets_are_filled_by_weight(spark):
    rng = random.Random(1)
    sources = [(str(i), rng.choice([0, 5, 400, 90_000]) + rng.randrange(9), rng.choice([1, 2, 3])) for i in range(40)]
    table = spark.createDataFrame([*sources, (None, 70, 2)], "source string, source_size long, weight int")
    sizes = np.array([s for _, s, _ in sources] + [70], dtype=float)
    weights = np.array([w for *_, w in sources] + [2], dtype=float)
    target = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(target - 2 * sizes, 0).sum()) > 1e-6:
        full = target >= 2 * sizes - 1e-9
        target = np.where(full, 2 * sizes, target + excess * weights / weights[~full].sum())
    found = {r.source: r.target for r in mixing.fill_targets(table).collect()}
    assert np.allclose([found[s] for s, *_ in sources] + [found[None]], target)


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "lamp,", "market."]) for _ in range(n))
    # One source holds a third of all rows; a fifth of each source's texts is junk.
    rows = [(i, prose(rng.randrange(1, 90)), rng.choice(["a", "b", "b", "c", None, "d"])) for i in range(3000)]
    rows = [(i, t.replace("r", "#%") if i % 5 == 0 else t, s) for i, t, s in rows]
    rows += [(4000, None, "a"), (4001, "", "a"), (4002, None, "empty"), (None, "one two", "b"), (None, "one two", "b")]
    docs = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, source string, size int")
    weights = spark.createDataFrame(
        [("a", 3), ("b", 1), ("c", 2), ("d", 1), ("empty", 1), (None, 2)], "source string, weight int"
    )
    mixed = mixing.mix_sources(docs, weights).collect()
    assert len(mixed) == len(rows)
    assert all(r.size == len((r.text or "").split()) for r in mixed)
    for source in ("a", "b", "c", "d", "empty", None):
        mine = [r for r in mixed if r.source == source]
        assert mine[0].source_size == sum(r.size for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 20
        # Whole passes come first, so copies differ by one at most.
        copies = {r.copies for r in mine}
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1
    junk = np.mean([r.copies for r in mixed if r.source == "b" and r.doc_id and r.doc_id % 5 == 0])
    assert junk < np.mean([r.copies for r in mixed if r.source == "b" and r.doc_id and r.doc_id % 5])
    again = mixing.mix_sources(docs.repartition(5), weights).collect()
    assert sorted(again, key=str) == sorted(mixed, key=str)


def cheapest_repair(turns):
    """Faults, and the cheapest edits found by a search over single edits, of ``(turn, role, text)`` in any order."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        solid = text.strip(" \t\n\v\f\r")
        faults.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    # Last role so far, and the roles that may follow it.
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest)
        for role in set(follow[last]) & {"u", "a"}:
            heapq.heappush(waiting, (cost + 3, audit + "I", at, role, (*kept, names[role] + ":")))
        if at < len(turns):
            _, name, text = turns[at]
            heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, last, kept))
            if faults[at] not in ("b", "d"):
                extra = 3 if faults[at] == "t" else 0
                if name[:1] and name[:1] in follow[last]:
                    edited = (cost + extra, audit + "K", at + 1, name[:1], (*kept, f"{name}:{text}"))
                    heapq.heappush(waiting, edited)
                for role in set(follow[last]) & {"u", "a"}:
                    edited = (cost + extra + 3, audit + "R", at + 1, role, (*kept, f"{names[role]}:{text}"))
                    heapq.heappush(waiting, edited)


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    # Chat turns made up for the test, with damaged ones among them.
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["How?", "So.", "Yes!  ", "cut off", " \n", None, "", "Thus: 1. 2"]
    rows = []
    for conv in [None, *range(150)]:
        length = 700 if conv == 7 else rng.randrange(1, 12)
        for turn in range(length):
            text = rng.choice(texts)
            text = f"{turn} {text}" if text and rng.random() < 0.8 else text
            role = roles[turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]), role, text, "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    more = spark.createDataFrame([(None,), *((i,) for i in range(151))], "conv_id long")
    repaired = role_repair.repair_conversations(turns)
    found = {r[0]: tuple(r)[1:] for r in role_repair.describe_repairs(repaired, more).collect()}
    space = lambda x: " " if x is None else x
    for conv in [None, *range(151)]:
        mine = [(t, space(r), space(x)) for c, t, r, x, _ in rows if c == conv]
        assert found[conv] == cheapest_repair(mine), conv
    assert found[150] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([], "source string, weight int")
    assert mixing.mix_sources(docs, weights).count() == 0
    vectors = grid_codes.sound_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert grid_codes.encode_vectors(vectors, grid_codes.fit_codebooks(vectors)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = role_repair.repair_conversations(turns)
    assert repaired.count() == 0 and role_repair.describe_repairs(repaired, turns).count() == 0
