"""A ten-line workbook whose panel can be checked by hand (all rows made up)."""

import datetime as dt
import math

import pytest

from fixtures import write_workbook
from statecast.operators import cleaning
from statecast.plans.forecasting import ForecastRun
from statecast.plans.workspace import Workspace
from statecast.settings import PanelSettings

RAW = PanelSettings(log_value=False)

# entity, month, value, invoices, country, recency, trailing mean/active/stddev (missing
# as 0), state, next state, train
EXPECTED = [
    (1, "2024-01", 30.0, 2, "UK", 0, 0.0, 0, 0.0, "active", "inactive", True),
    (1, "2024-02", 0.0, 0, "UK", 1, 30.0, 1, 0.0, "inactive", "active", True),
    (1, "2024-03", 15.0, 1, "FR", 0, 15.0, 1, 21.213203, "active", "inactive", True),
    (1, "2024-05", 0.0, 0, "FR", 2, 7.5, 1, 10.606602, "inactive", "inactive", False),
    (2, "2024-01", 0.0, 0, "DE", -1, 0.0, 0, 0.0, "dormant", "active", True),
    (2, "2024-02", 20.0, 1, "DE", 0, 0.0, 0, 0.0, "active", "inactive", True),
    (2, "2024-03", 0.0, 0, "DE", 1, 10.0, 1, 14.142136, "inactive", "active", True),
    (2, "2024-05", 0.0, 1, "DE", 0, 10.0, 1, 14.142136, "active", "active", False),
]


@pytest.fixture(scope="module")
def workbook(tmp_path_factory):
    return write_workbook(str(tmp_path_factory.mktemp("workbook")))


def test_threshold_interpolates(spark, workbook):
    ws = Workspace(spark, workbook)
    assert ws.threshold(RAW) == pytest.approx(877.5)


def test_panel_by_hand(spark, workbook):
    ws = Workspace(spark, workbook)
    rows = ws.compute_panel(RAW).orderBy("entity_id", "period_start").collect()
    got = [
        (
            r.entity_id,
            r.period_label,
            r.value,
            r.invoices,
            r.country,
            r.recency,
            r.trailing_mean or 0.0,
            r.trailing_active or 0,
            round(r.trailing_stddev or 0.0, 6),
            r.state,
            r.next_state,
            r.is_train,
        )
        for r in rows
    ]
    assert got == EXPECTED


def test_log_is_taken_per_line(spark, workbook):
    ws = Workspace(spark, workbook)
    first = ws.compute_panel(PanelSettings()).orderBy("entity_id", "period_start").first()
    assert first.value == pytest.approx(math.log(11) + math.log(21))


def test_no_pairs_when_test_has_one_period(spark, workbook):
    run = ForecastRun(Workspace(spark, workbook), RAW)
    assert run.pairs().count() == 0
    report = run.scored_pairs()
    from statecast.operators import evaluation as ev

    r = ev.classification_scores(report).first()
    assert r.n == 0 and r.accuracy is None and r.log_loss is None


def test_pairs_are_calendar_based(spark, workbook):
    ws = Workspace(spark, workbook)
    run = ForecastRun(ws, RAW)
    train_pairs = run.pairs(split=True).select("entity_id", "period_start", "target_period").collect()
    starts = sorted({(r.period_start, r.target_period) for r in train_pairs})
    # January pairs with March; February has no partner (April is absent).
    assert starts == [(dt.date(2024, 1, 1), dt.date(2024, 3, 1))]


def test_cleaning_keeps_null_descriptions_and_free_lines(spark, workbook):
    ws = Workspace(spark, workbook)
    clean = {r.invoice_id for r in ws.clean_lines(RAW).collect()}
    assert clean == {"i1", "i2", "i3", "i4", "i5", "i9"}
    assert cleaning.exact_quantile(ws.clean_lines(RAW), "line_value", 0.5) == pytest.approx(17.5)
