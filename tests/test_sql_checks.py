"""Every job with an SQL statement returns exactly the statement's rows (DuckDB)."""

import os

import pytest

from compare import compare
from statecast.plans import insight, jobs, outlook, sql_checks

JOBS = {
    "portfolio_outlook": outlook.portfolio_outlook,
    "scenario_value_forecast": outlook.scenario_value_forecast,
    "return_curve": insight.return_curve,
    "markov_assumption_test": insight.markov_assumption_test,
    "rolling_backtest": insight.rolling_backtest,
    "rule_sensitivity": insight.rule_sensitivity,
    "ingest_workbook": jobs.ingest_workbook,
    "clean_lines": jobs.clean_workbook_lines,
    "trim_outliers": jobs.trim_outlier_lines,
    "line_quality_report": jobs.line_quality_report,
    "period_buckets": jobs.period_buckets,
    "period_snapshot": jobs.monthly_snapshot,
    "densify_panel": jobs.densified_panel,
    "purchase_recency": jobs.purchase_recency,
    "trailing_features": jobs.trailing_features,
    "label_state": jobs.labelled_states,
    "build_panel": jobs.build_monthly_panel,
    "build_weekly_panel": jobs.build_weekly_panel,
    "temporal_split": jobs.split_panel,
    "first_entities": jobs.smallest_customers,
    "feature_table": jobs.feature_table,
    "state_counts": jobs.state_counts,
    "transition_counts": jobs.transition_counts,
    "transition_matrix": jobs.transition_matrix,
    "class_weights": jobs.class_weight_rows,
    "state_averages": jobs.state_averages,
    "align_horizon": jobs.aligned_pairs,
    "markov_next_state": jobs.markov_next_state,
    "markov_horizon": jobs.markov_horizon,
    "value_soft": jobs.value_soft,
    "value_hard": jobs.value_hard,
    "latest_value_forecast": jobs.latest_value_forecast,
    "markov_next_state_report": jobs.markov_next_state_report,
    "next_state_confusion": jobs.next_state_confusion,
    "markov_horizon_report": jobs.markov_horizon_report,
    "horizon_confusion": jobs.horizon_confusion,
    "markov_value_report": jobs.markov_value_report,
    "state_mix_drift": jobs.state_mix_drift,
    "js_divergence": jobs.js_divergence,
    "horizon_sweep": jobs.horizon_sweep,
    "horizon_report_sweep": jobs.horizon_report_sweep,
    "scenario_horizon": jobs.scenario_horizon,
    "persistence_baseline": jobs.persistence_baseline,
    "entity_running_mode": jobs.entity_running_mode,
    "global_running_mode": jobs.global_running_mode,
    "horizon_training_set": jobs.horizon_training_set,
}


def test_every_statement_has_a_job():
    assert set(sql_checks.QUERIES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    d = compare(spark, JOBS[name], sql_checks.QUERIES[name], source)
    assert d == "", d
