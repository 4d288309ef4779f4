"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them with the same columns, whatever
their names; the last returns sequences. An empty table stays empty. ``run`` writes every stage's result before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.llm.columns import set_aside
from statecast.llm.content_sort import mark_copies
from statecast.llm.jaccard_join import link_similar
from statecast.llm.packing import pack_documents
from statecast.llm.quality import add_quality
from statecast.llm.substring_dedup import remove_repeats
from statecast.storage import stage_table


def drop_bad_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that the quality model does not reject; null and empty texts have nothing against them."""
    plain, named_back = set_aside(docs, "doc_id", "text")
    return named_back(add_quality(plain).filter("good").select(plain.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of identical texts; null and empty text are the same.

    Rows that agree in id and text count once.
    """
    plain, named_back = set_aside(docs, "doc_id", "text")
    kept = mark_copies(plain).filter("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("kept_sha"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    both = plain.withColumn("sha", digest).join(
        kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("kept_sha")), "left_semi"
    )
    return named_back(both.dropDuplicates(["doc_id", "sha"]).select(plain.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles that agree to four fifths.

    The one with the smallest id stays. Rows that share an id or have none are told apart by their text. Texts
    without words are like no other and stay.
    """
    plain, named_back = set_aside(docs, "doc_id", "text")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = plain.withColumn("row", key)
    links = link_similar(keyed.select(F.col("row").alias("doc_id"), "text"), size=5, percent=80)
    dropped = links.filter("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return named_back(keyed.join(dropped, "row", "left_anti").select(plain.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut runs of 13 words or more that an earlier document has; documents with nothing left go.

    A document that loses nothing keeps its white space, and null stays null.
    """
    plain, named_back = set_aside(docs, "doc_id", "text", "n_chars")
    carried = tuple(c for c in plain.columns if c not in ("doc_id", "text"))
    left = remove_repeats(plain.withColumn("whole", F.col("text")), window=13, carry=("whole", *carried))
    left = left.filter("n_removed = 0 or n_removed < n_words")
    is_cut = F.col("n_removed") > 0
    left = left.withColumn("text", F.when(is_cut, F.col("kept")).otherwise(F.col("whole")))
    if "n_chars" in carried:
        n_chars = F.when(is_cut, F.length("kept")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return named_back(left.select(plain.columns))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of binary lengths up to 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_bad_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
