"""The retail workbook: two sheets of invoice lines, read with declared schemas.

Each sheet is a Parquet table with the shop's own column names. Reading by name makes
the sheets' different column orders irrelevant; the union is then renamed to the
canonical line columns used everywhere else.
"""

from __future__ import annotations

import hashlib
import os
import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEETS = ("invoice_lines_s1", "invoice_lines_s2")

# Declared schema of a workbook sheet, in the shop's column names.
SHEET_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

# Shop column -> canonical line column.
RENAMES = {
    "invoice": "invoice_id",
    "stock_code": "item_id",
    "invoice_date": "event_ts",
    "customer_id": "entity_id",
}

# Canonical line columns, in order.
LINE_COLUMNS = ("invoice_id", "item_id", "description", "quantity", "event_ts", "price", "entity_id", "country")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)


def table_file(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_sheet(spark: SparkSession, source_dir: str, sheet: str) -> DataFrame:
    return spark.read.schema(SHEET_SCHEMA).parquet(table_file(source_dir, sheet))


def conform_lines(df: DataFrame) -> DataFrame:
    """Rename shop columns to canonical names and fix the canonical types."""
    out = df.withColumnsRenamed(RENAMES)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA.fields])


def read_workbook(spark: SparkSession, source_dir: str, sheets: tuple[str, ...] = SHEETS) -> DataFrame:
    """Union of all sheets, aligned by column name, in canonical columns. Repeats are kept."""
    parts = [read_sheet(spark, source_dir, s) for s in sheets]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    return conform_lines(combined)


#: Lines that one task takes out repeats of; their set fits in its memory.
LINES_PER_TASK = 500_000


#: Lines that one task reads; it holds them in memory while it deals them out.
LINES_PER_READ = 1_000_000

_READ_SIZE = "spark.sql.files.maxPartitionBytes"
_read_size_lock = threading.RLock()


@contextmanager
def bounded_reads(spark: SparkSession, source_dir: str, lines: int):
    """While open, a task reads about ``LINES_PER_READ`` of the workbook's ``lines``.

    Spark sizes reading tasks by compressed bytes, of which a line takes very few: on large tables one task would get
    many million lines, too many for its memory.
    """
    sizes = [int(state.split(":")[0]) for state in source_files(spark, source_dir, SHEETS).values()]
    with _read_size_lock:
        before = spark.conf.get(_READ_SIZE)
        limit = _bytes(spark, before)
        # Spark counts opening a file as so many bytes more.
        opening = _bytes(spark, spark.conf.get("spark.sql.files.openCostInBytes"))
        wanted = (sum(sizes) + len(sizes) * opening) * LINES_PER_READ // max(lines, 1)
        spark.conf.set(_READ_SIZE, str(max(1, min(limit, wanted))))
        try:
            yield
        finally:
            spark.conf.set(_READ_SIZE, before)


def _bytes(spark: SparkSession, size: str) -> int:
    """A size in Spark's notation, such as ``128MB``, in bytes."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def distinct_lines(lines: DataFrame, n: int | None = None) -> DataFrame:
    """Keep each line once: rows equal in every canonical column (nulls equal) collapse.

    Runs on full-precision timestamps, so lines that differ only in the minute stay apart.
    Lines are dealt out first. Few of them repeat, so that a set of lines before the shuffle
    would save little, and on packed input files, of many million lines each, it would not fit in memory.
    The lines of an invoice stay together: they share most values, which then take little room in the shuffle.
    ``n`` is their number, counted if not given.
    """
    n = lines.count() if n is None else n
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, -(-n // LINES_PER_TASK))
    return lines.repartition(parts, "invoice_id", "event_ts").dropDuplicates(list(LINE_COLUMNS))


def source_files(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> dict[str, str]:
    """Length and modification time by path of every file of each table and of further
    deliveries to it (``name*.parquet``), on any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    seen = {}
    for name in names:
        pattern = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}*.parquet")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in fs.globStatus(pattern) or []:
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                file = files.next()
                seen[str(file.getPath())] = f"{file.getLen()}:{file.getModificationTime()}"
    return seen


def source_fingerprint(spark: SparkSession, source_dir: str, names: tuple[str, ...] = SHEETS) -> str:
    """Short key of the input files, used to name derived tables."""
    seen = [f"{path}:{state}" for path, state in source_files(spark, source_dir, names).items()]
    return hashlib.sha1("\n".join([source_dir, *sorted(seen)]).encode()).hexdigest()[:12]
