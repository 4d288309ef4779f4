"""Where jobs keep their tables and fitted models.

Tables live under one shared root that every executor can reach: the folder named by
``spark.checkpoint.dir``, or a folder in the session's warehouse when there is none.

A table is a folder of immutable versions ``v00000``, ``v00001``, ...; a version is
visible once Spark's ``_SUCCESS`` marker is in it. Overwriting a table writes the next
version, so a job can read the current version and replace it in the same plan. The version
before stays for those who still read it; older ones go, as far as this process wrote them.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{5})$")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables; also made the session's checkpoint directory."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            is_local = sc.master.split("[")[0] == "local"
            if not is_local and not sc.getConf().contains("spark.sql.warehouse.dir"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/statecast"
        sc.setCheckpointDir(root)
    # getCheckpointDir appends a per-application subfolder; tables are shared across
    # applications, so they live beside it.
    return _strip_scheme(os.path.dirname(sc.getCheckpointDir().rstrip("/")))


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def table_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(storage_root(spark), "tables", *parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m:
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> str | None:
    done = [v for v, ok in _versions(spark, path) if ok]
    return os.path.join(path, f"v{done[-1]:05d}") if done else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of table {path}")
    return spark.read.parquet(version)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), file_rows: int = 0) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns that version's folder.

    ``file_rows`` is the largest number of rows in a file; 0 sets no limit."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = versions[-1][0] + 1 if versions else 0
    target = os.path.join(path, f"v{nxt:05d}")
    writer = df.write.mode("error").option("maxRecordsPerFile", file_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new_folder(target))
    for number, _ in versions[:-1]:
        remove_own(spark, os.path.join(path, f"v{number:05d}"))
    return target


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), file_rows: int = 0) -> DataFrame:
    """Write a new version and return it read back, which also cuts the lineage."""
    target = write_table(df, path, partition_by, file_rows)
    return df.sparkSession.read.parquet(target)


#: Folders that this process wrote and may remove again.
_OWN: set[str] = set()


def new_folder(path: str) -> str:
    """``path``, which must not exist yet, noted as this process's own."""
    _OWN.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder, or one below it, that this process wrote; anything else stays."""
    if not any(path == own or path.startswith(own + "/") for own in _OWN):
        return False
    fs, jpath = _fs(spark, path)
    return fs.delete(jpath, True)


def stage_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder of its own and return it read back.

    This cuts the lineage: a lost executor costs no more than the step it was working on. The folder
    goes when the session's process ends.
    """
    path = os.path.join(storage_root(df.sparkSession), "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).parquet(path)
    fs, jpath = _fs(df.sparkSession, path)
    fs.deleteOnExit(jpath)
    return df.sparkSession.read.schema(df.schema).parquet(path)
