"""Versions of tables, and which folders are removed."""

import os
import subprocess
import sys

from statecast import storage


def test_the_last_two_versions_stay(spark, scratch):
    path = os.path.join(scratch, "table")
    for n in range(4):
        df = storage.overwrite_table(spark.range(n), path)
        assert df.count() == n
    assert sorted(os.listdir(path)) == ["v00002", "v00003"]


def test_files_hold_no_more_rows_than_asked_for(spark, scratch):
    path = storage.write_table(spark.range(25).coalesce(1), os.path.join(scratch, "table"), file_rows=10)
    files = [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".parquet")]
    assert sorted(spark.read.parquet(f).count() for f in files) == [5, 10, 10]


def test_only_own_folders_are_removed(spark, scratch):
    foreign = os.path.join(scratch, "table", "v00000")
    spark.range(3).write.parquet(foreign)
    assert not storage.remove_own(spark, foreign)
    for n in range(3):
        storage.write_table(spark.range(n), os.path.dirname(foreign))
    assert sorted(os.listdir(os.path.dirname(foreign))) == ["v00000", "v00002", "v00003"]


STAGE = """
import sys
from pyspark.sql import SparkSession
from statecast import storage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
print("rows", storage.stage_table(spark.range(5), "numbers").count())
"""


def test_stages_go_with_the_process(scratch):
    path = os.pathsep.join(p for p in sys.path if p)
    done = subprocess.run(
        [sys.executable, "-c", STAGE, scratch], env={**os.environ, "PYTHONPATH": path}, capture_output=True, text=True, timeout=300
    )
    assert "rows 5" in done.stdout, done.stderr[-2000:]
    assert os.listdir(os.path.join(scratch, "stages")) == []
