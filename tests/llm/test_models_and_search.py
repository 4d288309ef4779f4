"""Neighbour search against brute force, and toxicity on rows held out, both on data made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from statecast.llm import prefix_forest, toxicity


def test_neighbours(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(600, 8)).astype(np.float32)
    values[50:80] = values[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (1000, [1.0])]
    found = prefix_forest.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0"
    ).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((values.astype(float) - values[q].astype(float)) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert np.allclose([s for _, _, s in mine], [distance[i] for _, i, _ in mine])
        hits += len({i for _, i, _ in mine} & set(expected))
        if q == 0:
            assert [i for _, i, _ in mine] == list(range(50, 60))
    assert hits >= 54 and {r.query_id for r in found} == set(range(0, 600, 100))


def test_lone_queries_find_all_their_neighbours(spark):
    rng = np.random.default_rng(1)
    at = np.arange(3000)
    # Two dense groups, with the queries at their outer ends, and two queries far from both.
    place = np.where(at % 5 == 0, 2, 1) * np.where(at % 2 == 0, 1, -1)
    values = place[:, None] * rng.normal(size=16) + 0.01 * rng.normal(size=(3000, 16))
    values[[5, 1005]] = 50 * rng.normal(size=(2, 16))
    values = values.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    found = prefix_forest.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 5 = 0"
    ).collect()
    mine = {q: {r.vec_id for r in found if r.query_id == q} for q in range(0, 3000, 5)}
    assert {len(ids) for ids in mine.values()} == {10}


def test_an_outlier_does_not_add_to_the_work_of_others(spark):
    values = np.random.default_rng(2).normal(size=(3000, 16)).astype(np.float32)
    planes = prefix_forest.Planes.fit(values[1000:], 8, 7)
    found = []
    for outlier in (False, True):
        if outlier:
            # Far from all other rows.
            values[0] = 1000 * values[0]
        rows = [(i, v.tolist(), i < 50) for i, v in enumerate(values)]
        table = spark.createDataFrame(rows, "id long, embedding array<float>, asks boolean")
        found.append(prefix_forest.fit_ascent(table, planes, len(rows), 10, 0.9)[1])
    assert found[0] == found[1]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    plain = ["river", "stone", "lamp", "market", "walks", "green", "paper", "seven"]

    def text(toxic):
        words = [rng.choice(plain) + rng.choice(["", "s", "ed"]) for _ in range(rng.randrange(5, 120))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["blorgface", "blorghead", "zudnik"])
        return " ".join(words)

    labels = np.array([i % 3 == 0 for i in range(500)], dtype=float)
    network = toxicity.train(pa.array([text(x) for x in labels]), labels)
    tests = [(i, text(i % 2)) for i in range(100)] + [(100, ""), (101, None)]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(tests, "doc_id long, text string"), network).collect()}
    assert sum((scores[i] >= 0.3) == bool(i % 2) for i in range(100)) >= 95
    assert 0 <= scores[100] == scores[101] < 0.5
