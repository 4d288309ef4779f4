"""Text operators against plain Python versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from statecast.llm import bpe_codec, content_sort, jaccard_join, packing, quality, resharding, substring_dedup, token_files, words

WORDS = "the of and Über river <|endoftext|> stone, lamp 42 grün don't \U0001f600 it's market. old".split()


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd white space, empty and null texts, and one long text."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "x", "yz", str(rng.randrange(99))]) for _ in range(n))
    texts = [prose(rng.randrange(1, 90)) for _ in range(40)]
    base, passage = prose(120), prose(30)
    near = base.split()
    for i in range(12):
        changed = near.copy()
        changed[rng.randrange(len(near))] = f"new{i % 5}"
        texts.append(" ".join(changed))
    texts += [prose(20) + "\n" + passage + "\t " + prose(9) for _ in range(6)]
    texts += [base] * 5 + ["", None, "   \n\t ", "one", "One two", "one  two", "a" * 3000, prose(6000)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # A column whose name an operator also uses.
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, size string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_exact_copies(docs, rows):
    for keep, pick in (("smallest", min), ("largest", max)):
        for r in content_sort.mark_copies(docs, keep).collect():
            text = rows[r.doc_id][1] or ""
            group = [i for i, t in rows if (t or "") == text]
            assert (r.keep_id, r.group_size, r.kept) == (pick(group), len(group), r.doc_id == pick(group))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    marked = content_sort.mark_copies(docs).collect()
    assert sorted((r.text_sha256[:4], r.group_size) for r in marked if r.kept) == [("3e23", 1), ("ca97", 3)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(docs, rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        whole = [tuple(words)] if words else []
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} or set(whole)
    part = {i: i for i in sets}
    for _ in range(len(rows)):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if all(part[part[i]] == part[i] for i in part):
            break
    found = jaccard_join.link_similar(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize("window", [3, 13, 40])
def test_repeated_passages(docs, rows, window):
    first, expected = {}, {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for j in range(len(words) - window + 1):
            if first.setdefault(tuple(words[j : j + window]), i) < i:
                gone[j : j + window] = [True] * window
        expected[i] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone))
    found = substring_dedup.remove_repeats(docs, window).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in found} == expected


def test_bpe_equals_the_library(docs, rows, library):
    for r in bpe_codec.decode_documents(bpe_codec.encode_documents(docs)).collect():
        ids = _ids(library, rows[r.doc_id][1])
        assert r.ids == ids and r.text == library.decode(ids, skip_special_tokens=False)


def test_sequences_hold_every_token_once(docs, rows, library):
    pieces = {}
    packed = packing.pack_documents(docs, longest=64)
    by_number = [r.length for r in packed.coalesce(1).orderBy("sequence_id").collect() if r.sequence_id < 1 << 33]
    assert by_number == sorted(by_number)
    for r in packed.collect():
        assert r.length <= 64 and r.length & (r.length - 1) == 0
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in rows:
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == [*_ids(library, text), 1]


def test_token_files(docs, rows, library):
    start = 0
    for r in sorted(token_files.describe_tokens(token_files.write_tokens(docs)).collect()):
        ids = np.array([*_ids(library, rows[r.doc_id][1]), 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_chosen_tokens_are_read_from_the_files(spark, docs, rows, library):
    rng = random.Random(7)
    ids = {i: [*_ids(library, text), 0] for i, text in rows}
    wanted = {(i, rng.randrange(len(ids[i]))) for i in rng.choices(list(ids), k=60)}
    asked = [*wanted, *list(wanted)[:5], (0, len(ids[0])), (0, -1), (12345, 0), (None, 0)]
    found = token_files.read_tokens(token_files.write_tokens(docs), spark.createDataFrame(asked, "doc_id long, place int"))
    assert sorted(map(tuple, found.collect())) == sorted((i, at, ids[i][at]) for i, at in wanted)


def test_results_do_not_depend_on_the_number_of_hash_groups(docs, monkeypatch):
    def results():
        cut = substring_dedup.remove_repeats(docs, 13).select("doc_id", "kept").collect()
        return sorted(jaccard_join.link_similar(docs, 5, 80).collect()), sorted(cut)

    few = results()
    monkeypatch.setattr(words, "GROUP_HASHES", 100)
    assert results() == few


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000).astype(np.uint32) >> np.arange(5000, dtype=np.uint32) % 20
    codes = token_files.AddressableCodes.encode(ids)
    at = np.random.default_rng(2).permutation(5000)
    assert (codes.at(at) == ids[at]).all() and (codes.between(513, 4097) == ids[513:4097]).all()


def test_new_shards_are_even(spark, docs, rows):
    placed = resharding.reshard(docs.withColumn("old_shard", (F.col("doc_id") % 3).cast("int")), 3, 4).collect()
    assert sorted(r.doc_id for r in placed) == [i for i, _ in rows]
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.size == len((rows[r.doc_id][1] or "").encode()) + 1 for r in placed)


def test_equal_texts_share_a_shard(spark):
    texts = [(i, f"text number {i} " * 3) for i in range(4000)] + [(5000 + i, "many copies of this text") for i in range(500)]
    old = F.pmod(F.xxhash64("text"), F.lit(3)).cast("int")
    placed = resharding.reshard(spark.createDataFrame(texts, "doc_id long, text string").withColumn("old_shard", old), 3, 4)
    assert placed.filter("doc_id >= 5000").select("shard").distinct().count() == 1
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)


def test_small_groups_stay_together_beside_a_large_one(spark):
    texts = [(i, f"text number {i // 2} of all") for i in range(12000)]
    texts += [(20000 + i, "many copies of this text " * 4) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("old_shard", F.lit(0))
    placed = resharding.reshard(docs, 1, 4)
    torn = placed.filter("doc_id < 20000").groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1")
    assert torn.count() == 0 and placed.count() == len(texts)
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.03 * min(sizes)


def test_near_copies_are_dropped_row_by_row(spark):
    first, second, third = (" ".join(f"{kind}{i}" for i in range(60)) for kind in "abc")
    rows = [(1, first), (2, first + " x"), (2, second), (None, first + " y"), (5, third), (5, third + " z"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[:2]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "a0"), (2, "b0"), (5, "c0"), (None, "al")]


def test_flow_moves_the_least():
    moving = 1.0 - np.eye(3, 4)
    flow = resharding.cheapest_flow(np.array([10, 2, 8]), np.array([5, 5, 5, 5]), moving)
    assert flow.sum(axis=0).tolist() == [5] * 4 and flow.sum(axis=1).tolist() == [10, 2, 8]
    assert (flow * moving).sum() == 8


def _least_cost(supply, capacity, cost):
    """The least cost of emptying ``supply`` into ``capacity``, found by trying every place for each unit."""
    if not any(supply):
        return 0
    i = next(i for i, s in enumerate(supply) if s)
    rest = [s - (j == i) for j, s in enumerate(supply)]
    return min(
        cost[i][j] + _least_cost(rest, [c - (k == j) for k, c in enumerate(capacity)], cost)
        for j in range(len(capacity))
        if capacity[j]
    )


def test_flow_equals_exhaustive_search():
    rng = np.random.default_rng(5)
    for _ in range(40):
        supply = rng.integers(0, 3, 3)
        capacity = np.bincount(rng.integers(0, 3, supply.sum()), minlength=3)
        cost = rng.integers(0, 4, (3, 3)).astype(float)
        flow = resharding.cheapest_flow(supply, capacity, cost)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) == capacity).all() and (flow >= 0).all()
        assert (flow * cost).sum() == _least_cost(supply.tolist(), capacity.tolist(), cost.tolist())


def test_only_what_must_move_moves(spark):
    # Three even shards each give a part to a fourth; some rows have no shard yet.
    texts = [(i, f"text {i:05}", i % 3) for i in range(6000)] + [(9000 + i, f"text {i:05}", None) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, old_shard int")
    placed = resharding.reshard(docs, 3, 4)
    assert placed.count() == 6100 and placed.filter("old_shard is null").count() == 100
    stayed = placed.filter("old_shard = shard").count()
    assert abs(stayed - 3 * 6100 / 4) < 30
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.01 * min(sizes)


def test_even_shards_keep_their_rows(spark):
    texts = [(i, f"text {i:05}", i % 4) for i in range(400)]
    placed = resharding.reshard(spark.createDataFrame(texts, "doc_id long, text string, old_shard int"), 4, 4)
    assert placed.filter("old_shard = shard").count() == 400
    assert placed.groupBy("shard", "slot").count().filter("count > 1 or slot >= 100").count() == 0


def test_quality_finds_junk_without_labels(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "the", "lamp,", "market.", "old", "walks"]) for _ in range(n))
    junk = [lambda: prose(40).upper().replace(" ", "!! "), lambda: prose(40).replace(" ", "%%% "), lambda: "so " * 50]
    junk.append(lambda: prose(40).replace(" ", " | "))
    texts = [(i, junk[i % 4]() if i % 8 < 1 or i % 8 == 5 else prose(60)) for i in range(400)]
    bad = {i for i, _ in texts if i % 8 < 1 or i % 8 == 5}
    marked = quality.add_quality(spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string"))
    wrong = {r.doc_id for r in marked.collect() if r.good == (r.doc_id in bad)}
    assert len(wrong) <= 8 and not wrong & {900, 901}


def test_quality_learns_from_the_whole_table(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "the", "lamp,", "market.", "old", "walks"]) for _ in range(n))
    # Made up for the test: one kind of junk in the first half of the table, another in the last rows.
    texts = [(i, prose(30).upper() if i % 10 == 0 else prose(30)) for i in range(9000)]
    texts += [(i, prose(30).replace(" ", "%%% ")) for i in range(9000, 10000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    marked = quality.add_quality(docs)
    assert marked.filter("doc_id >= 9000 and good").count() <= 20
    assert marked.filter("doc_id < 9000 and doc_id % 10 > 0 and not good").count() <= 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, old_shard int")
    results = [
        content_sort.mark_copies(docs),
        jaccard_join.link_similar(docs, 3, 90),
        substring_dedup.remove_repeats(docs, 13),
        bpe_codec.encode_documents(docs),
        packing.pack_documents(docs),
        token_files.describe_tokens(token_files.write_tokens(docs)),
        resharding.reshard(docs, 2, 3),
        quality.add_quality(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_each_kind_of_junk_is_seen_beside_the_other(spark):
    rng = random.Random(6)
    some = ["river", "stone", "the", "lamp,", "market.", "old", "walks", "Garden"]
    prose = lambda n: " ".join(rng.choice(some) for _ in range(n))
    texts = [(i, prose(rng.randrange(20, 80))) for i in range(2700)]
    # Made up for the test: texts all in capitals, and texts that repeat one word.
    texts += [(3000 + i, prose(40).upper()) for i in range(150)] + [(4000 + i, " ".join([rng.choice(some)] * 40)) for i in range(150)]
    marked = quality.add_quality(spark.createDataFrame(texts, "doc_id long, text string"))
    bad = {r.doc_id for r in marked.filter("not good").collect()}
    assert len(bad ^ {i for i, _ in texts if i >= 3000}) <= 6
