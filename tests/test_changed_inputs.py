"""Stored tables follow their input files."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from statecast.plans import jobs, workspace as workspaces
from statecast.plans.workspace import workspace
from statecast.settings import PanelSettings
from statecast.sources import workbook


def _copy(data_dir, scratch):
    source = os.path.join(scratch, "tables")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), source)
    for folder, _, files in os.walk(source):
        for name in [folder, *(os.path.join(folder, f) for f in files)]:
            os.chmod(name, 0o755)
    return source


def test_new_workbook_sheet_changes_the_panel(spark, data_dir, scratch):
    source = _copy(data_dir, scratch)
    before = jobs.build_monthly_panel(spark, source).agg(F.sum("value")).first()[0]
    sheet = os.path.join(source, "invoice_lines_s2.parquet")
    lines = pq.read_table(sheet)
    pq.write_table(lines.slice(0, lines.num_rows // 2), sheet)
    assert jobs.build_monthly_panel(spark, source).agg(F.sum("value")).first()[0] < before


def test_dormancy_and_excluded_item_are_settings(spark, data_dir):
    tables = workspace(spark, os.path.join(data_dir, "sf0.001"))
    idle = (F.col("state") == "inactive") & (F.col("recency") > 3)
    assert tables.panel(PanelSettings()).filter(idle).count() > 0
    assert tables.panel(PanelSettings(dormant_after=3)).filter(idle).count() == 0
    item = tables.clean_lines().filter("description is not null").first().description
    left = tables.clean_lines(PanelSettings(excluded_item=item))
    assert left.filter(F.col("description") == item).count() == 0


def test_repeats_are_dropped_after_lines_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(workbook, "LINES_PER_TASK", 10)
    # Lines made up for the test: 400, each twice.
    lines = spark.range(800).select(*[(F.col("id") % 400).cast("string").alias(c) for c in workbook.LINE_COLUMNS])
    found = workbook.distinct_lines(lines)
    assert found.count() == 400
    assert found.rdd.getNumPartitions() == 80
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    before_shuffle = plan.split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle


def test_lines_of_an_invoice_stay_together(spark, monkeypatch):
    monkeypatch.setattr(workbook, "LINES_PER_TASK", 10)
    # Lines made up for the test: 40 invoices of 10 lines.
    lines = spark.range(400).select(
        *[(F.col("id") % (40 if c in ("invoice_id", "event_ts") else 400)).cast("string").alias(c) for c in workbook.LINE_COLUMNS]
    )
    found = workbook.distinct_lines(lines)
    placed = found.select("invoice_id", F.spark_partition_id().alias("part"))
    parts = placed.groupBy("invoice_id").agg(F.count_distinct("part").alias("n"), F.count("*").alias("lines"))
    assert {(r.n, r.lines) for r in parts.collect()} == {(1, 10)}


def test_canonical_lines_are_stored_in_small_files(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(workspaces, "LINES_PER_FILE", 100)
    lines = workspace(spark, _copy(data_dir, scratch)).write_canonical_lines()
    per_file = lines.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 100


def test_a_task_reads_a_bounded_number_of_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(workbook, "LINES_PER_READ", 500)
    # Lines made up for the test: 40 files of 100 lines in each sheet.
    lines = spark.range(8000).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in workbook.SHEET_SCHEMA if f.name != "invoice_date"])
    lines = lines.withColumn("invoice_date", F.lit("2020-01-01").cast("timestamp_ntz"))
    for i, sheet in enumerate(workbook.SHEETS):
        half = lines.filter(f"quantity % 2 = {i}").repartitionByRange(40, "quantity")
        half.write.parquet(workbook.table_file(scratch, sheet))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        most = lambda: workbook.read_workbook(spark, scratch).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most() > 1000
        with workbook.bounded_reads(spark, scratch, 8000):
            assert most() <= 600
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
