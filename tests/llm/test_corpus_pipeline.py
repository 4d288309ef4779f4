"""Every stage of the pipeline on rows made up for the tests, with columns named like those the operators use."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statecast.llm import resharding

NAMES = ["quality", "good", "_sha", "_row", "row", "sha", "id", "before", "_text", "_part", "kept", "n_removed", "key", "column 0"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "the", "lamp,", "market."]) + str(rng.randrange(99)) for _ in range(n))
    base, passage = prose(80), prose(30)
    texts = [prose(rng.randrange(5, 60)) for _ in range(200)]
    texts += [base, base, base + " more", None, "", " \n", f"{prose(20)} {passage}", f"{prose(9)} {passage} {prose(7)}"]
    texts += [prose(40).replace(" ", "%%% ") for _ in range(20)]
    rows = [(i, t, *[f"{c} of {i}" for c in NAMES]) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], *NAMES)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"`{c}` string" for c in NAMES]]))


def _others(df):
    return {(r["doc_id"], *(r[c] for c in NAMES)) for r in df.collect()}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_all_columns(spark, docs, stage):
    left = stage[1](spark, docs, "")
    assert left.columns == docs.columns and left.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert 0 < left.count() <= docs.count() and _others(left) <= _others(docs)


def test_what_each_stage_drops(spark, docs):
    bad, copies, near, passages = (stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES[:-1])
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(docs) - ids(bad) == set(range(208, 228))
    # 201 repeats 200, an empty text repeats null, and the row without id repeats the text of 1.
    assert ids(docs) - ids(copies) == {201, 204, None} and copies.count() == docs.count() - 4
    assert ids(docs) - ids(near) == {201, 202, None}
    cut = {r.doc_id: r.text for r in passages.collect()}
    assert len(cut[207].split()) == 16 and cut[206] == docs.filter("doc_id = 206").first().text


def test_run(spark, docs, scratch):
    docs.select("doc_id", "text", "quality").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.select("doc_id").distinct().count() > 150 and packed.filter("length > 2048").count() == 0
    docs.select("doc_id", "text", "quality").limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_resharding_keeps_all_columns(spark, docs):
    placed = resharding.reshard(docs.withColumn("old_shard", (F.hash("text") % 2 + 1).cast("int")), 3, 4)
    assert placed.count() == docs.count() and _others(placed) == _others(docs)
    assert set(placed.columns) == {*docs.columns, "old_shard", "size", "slot", "shard"}
