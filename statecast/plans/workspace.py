"""A workspace ties one input folder to its derived tables and fitted models.

Derived tables are written once per (input files, library code, settings) and read
back by later jobs, which both avoids recomputation and cuts lineage at the stage
boundaries: canonical lines -> panel -> models -> scores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast import storage
from statecast.operators import cleaning, panel as panel_ops
from statecast.settings import PanelSettings
from statecast.sources import workbook


def _code_fingerprint() -> str:
    """Hash of the library's own source, so tables written by other code are not reused."""
    h = hashlib.sha1()
    pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for dirpath, _, files in sorted(os.walk(pkg)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(dirpath, f), "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:8]


_CODE = _code_fingerprint()

#: Lines in one file of the canonical table. Spark reads files together in one task, but counts each as 4 MB at least:
#: with small files, a task that sorts its lines has few enough of them to do so in memory.
LINES_PER_FILE = 100_000


def settings_key(settings) -> str:
    return hashlib.sha1(repr(sorted(asdict(settings).items())).encode()).hexdigest()[:10]


def panel_key(settings: PanelSettings) -> str:
    """Key of all settings that a panel depends on: forecasts with other horizons share it."""
    return settings_key(settings.with_(horizon=1))


class Workspace:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.key = self.current_key(spark, source_dir)
        self._memo: dict = {}

    @staticmethod
    def current_key(spark: SparkSession, source_dir: str) -> str:
        return f"{workbook.source_fingerprint(spark, source_dir)}-{_CODE}"

    def path(self, *parts: str) -> str:
        return storage.table_path(self.spark, self.key, *parts)

    # --- lines ---------------------------------------------------------------------

    def raw_lines(self) -> DataFrame:
        """Both sheets combined by column name, repeats included."""
        return workbook.read_workbook(self.spark, self.source_dir)

    def write_canonical_lines(self) -> DataFrame:
        """Distinct lines of both sheets, written as the canonical lines table."""
        lines = self.raw_lines()
        n = lines.count()
        with workbook.bounded_reads(self.spark, self.source_dir, n):
            return storage.overwrite_table(workbook.distinct_lines(lines, n), self.path("lines"), file_rows=LINES_PER_FILE)

    def canonical_lines(self) -> DataFrame:
        p = self.path("lines")
        if not storage.table_exists(self.spark, p):
            return self.write_canonical_lines()
        return storage.read_table(self.spark, p)

    def sampled_lines(self, settings: PanelSettings) -> DataFrame:
        lines = self.canonical_lines()
        if settings.half_sample:
            lines = cleaning.sample_lines(lines, settings.sample_fraction, settings.seed)
        return lines

    def clean_lines(self, settings: PanelSettings = PanelSettings()) -> DataFrame:
        return cleaning.clean_lines(self.sampled_lines(settings), settings.excluded_item)

    def threshold(self, settings: PanelSettings = PanelSettings()) -> float | None:
        k = ("threshold", settings.half_sample, settings.sample_fraction, settings.seed, settings.outlier_quantile, settings.excluded_item)
        if k not in self._memo:
            self._memo[k] = cleaning.exact_quantile(self.clean_lines(settings), "line_value", settings.outlier_quantile)
        return self._memo[k]

    def trimmed_lines(self, settings: PanelSettings = PanelSettings()) -> DataFrame:
        return cleaning.trim_outliers(self.clean_lines(settings), settings.outlier_quantile, self.threshold(settings))

    def anchor(self, settings: PanelSettings = PanelSettings()) -> dt.date | None:
        """Earliest event date among lines with a customer, before the other rules:
        the origin of two-week periods."""
        k = ("anchor", settings.half_sample, settings.sample_fraction, settings.seed)
        if k not in self._memo:
            lines = self.sampled_lines(settings)
            self._memo[k] = (
                lines.filter(F.col("entity_id").isNotNull()).agg(F.min(F.to_date("event_ts"))).first()[0]
            )
        return self._memo[k]

    # --- panel ---------------------------------------------------------------------

    def compute_panel(self, settings: PanelSettings = PanelSettings()) -> DataFrame:
        """Panel with ``is_train``, computed from the lines (not read from storage)."""
        anchor = self.anchor(settings) if settings.freq == "2W" else None
        lines = panel_ops.assign_periods(self.trimmed_lines(settings), settings.freq, anchor)
        periods = panel_ops.observed_periods(lines)
        customers = lines.agg(F.approx_count_distinct("entity_id")).first()[0]
        snap = panel_ops.spread_customers(panel_ops.period_snapshot(lines, settings.log_value), customers * len(periods))
        dense = panel_ops.densify(snap, periods, settings.freq)
        labelled = panel_ops.label_panel(dense, settings.freq, settings.lookback, settings.dormancy)
        if settings.test_mode:
            labelled = panel_ops.first_entities(labelled, settings.test_entities)
        return panel_ops.temporal_split(labelled, settings.train_ratio)

    def write_panel(self, settings: PanelSettings = PanelSettings()) -> DataFrame:
        p = self.path("panel", panel_key(settings))
        out = storage.overwrite_table(self.compute_panel(settings).sortWithinPartitions("entity_id", "period_start"), p)
        self._memo[("panel", panel_key(settings))] = out
        return out

    def panel(self, settings: PanelSettings = PanelSettings()) -> DataFrame:
        """The stored panel for these settings (written on first use), with ``is_train``."""
        k = ("panel", panel_key(settings))
        if k not in self._memo:
            p = self.path("panel", panel_key(settings))
            if storage.table_exists(self.spark, p):
                self._memo[k] = storage.read_table(self.spark, p)
            else:
                self.write_panel(settings)
        return self._memo[k]


_WORKSPACES: dict = {}


def workspace(spark: SparkSession, source_dir: str) -> Workspace:
    """One workspace per (session, input folder), shared by the jobs of a process.

    When an input file has changed, a new one takes its place, with nothing derived yet.
    """
    k = (id(spark), os.path.abspath(source_dir))
    ws = _WORKSPACES.get(k)
    if ws is None or ws.spark is not spark or ws.key != Workspace.current_key(spark, source_dir):
        ws = Workspace(spark, source_dir)
        _WORKSPACES[k] = ws
    return ws
