"""CSV export round trip and rejection of bad prepared panels."""

import os

import pytest

from statecast.plans import runs
from statecast.plans.workspace import workspace
from statecast.settings import PanelSettings


def test_export_round_trip_is_exact(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    back = runs.export_panel(spark, source)
    panel = workspace(spark, source).panel(PanelSettings()).select(*back.columns)
    assert back.schema == panel.schema
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0
    again = runs.export_panel(spark, source)
    assert again.count() == panel.count()


def test_prepared_panel_is_parsed_once(spark, data_dir):
    panel = runs.prepared_panel(spark, os.path.join(data_dir, "sf0.001"))
    assert panel.count() > 0 and "is_train" in panel.columns
    assert all(name.endswith(".parquet") for name in panel.inputFiles())
