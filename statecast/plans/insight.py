"""Jobs that tell how far the forecasts can be trusted, what drives them, and what customers kept of their purchases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast import storage
from statecast.functions import states as S
from statecast.operators import boosted, cleaning, diagnostics, evaluation as ev, panel as panel_ops, value as value_ops
from statecast.operators.next_state import fit_logistic_transitions, normalised
from statecast.operators.returns import match_returns
from statecast.plans import jobs
from statecast.plans.forecasting import ForecastRun
from statecast.plans.workspace import workspace
from statecast.settings import FULL_FEATURES, K, STATES, TEST_ITEM_DESCRIPTION, PanelSettings
from statecast.sources.workbook import LINE_COLUMNS


def rolling_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markov forecasts made at every month from what was known then, scored two months later."""
    return diagnostics.rolling_backtest(jobs.forecast_run(spark, source_dir).panel)


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """After how many months without a purchase customers stop coming back."""
    return diagnostics.return_curve(jobs.forecast_run(spark, source_dir).panel)


def markov_assumption_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether moves from a state differ by month, country, recency or the state before."""
    return diagnostics.assumption_test(jobs.forecast_run(spark, source_dir).panel)


def horizon_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast state probabilities two months ahead against the shares that occurred."""
    return diagnostics.calibration(jobs.state_pairs(jobs.forecast_run(spark, source_dir)))


def transition_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much worse the boosted state forecasts get on test rows when one input's values are exchanged between rows."""
    run = jobs.forecast_run(spark, source_dir)
    return diagnostics.input_importance(run.transition_model(), run.test_features(), ("state_code", *FULL_FEATURES))


def method_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the state-based value forecasts differ from direct regression by more than chance."""
    run = jobs.forecast_run(spark, source_dir)
    run.fit_models(direct=True)
    pairs = boosted.direct_forecast(run.direct_model(), jobs.value_pairs(run), FULL_FEATURES, out="direct")
    return diagnostics.error_differences(pairs, jobs.value_forecasts(run), F.col("direct"))


def weekly_horizon_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion of the Markov and boosted states two weeks ahead on the weekly panel."""
    pairs = jobs.state_pairs(jobs.forecast_run(spark, source_dir, jobs.WEEKLY))
    out = None
    for model in ("markov", "boosted"):
        part = ev.confusion_matrix(pairs, predicted=f"{model}_code", row_counts=True)
        part = ev.labelled(part, model=model)
        out = part if out is None else out.unionByName(part)
    return out


def swapped_model_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-month forecast with multinomial logistic regression in place of the boosted trees.

    ``m_jk`` is the chance of state k next month if the row's state were j.
    """
    base = jobs.forecast_run(spark, source_dir)
    train = base.feature_table().filter("is_train")
    weights = boosted.class_weights(boosted.label_counts(train, "next_state_code"))
    model = fit_logistic_transitions(train, FULL_FEATURES, weights)
    run = ForecastRun(base.ws, base.settings, next_state_model=model)
    rows = run.boosted_horizon()
    for j in range(K):
        rows = model.raw_scores(rows, F.lit(j), f"_s{j}_").withColumn(f"_m{j}", normalised(f"_s{j}_"))
    return value_ops.soft_value(rows, base.averages()).select(
        "entity_id",
        "period_start",
        "state_code",
        *[F.col(f"_m{j}")[k].alias(f"m_{j}{k}") for j in range(K) for k in range(K)],
        *[f"p_{s}" for s in STATES],
        "predicted_code",
        "expected_value",
    )


#: Alternatives to the two hand-picked rules of the panel.
DORMANCY_CHOICES = (3, 6, 12, 18)
EXCLUDED_CHOICES = (TEST_ITEM_DESCRIPTION, "Carriage charge", "Manual")


def rule_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, state mix and Markov scores under other dormancy limits and other excluded items."""
    ws = workspace(spark, source_dir)
    ws.canonical_lines()
    base = PanelSettings()
    excluded = {text: base.with_(excluded_item=text) for text in EXCLUDED_CHOICES}
    with ThreadPoolExecutor(max_workers=len(excluded)) as pool:
        list(pool.map(ws.panel, excluded.values()))
    # A dormancy limit only changes the labels, so the stored panel is labelled anew, not built again.
    relabelled = [
        ("dormancy_months", str(limit), ForecastRun(ws, base, panel=panel_ops.add_states(ws.panel(base), limit)))
        for limit in DORMANCY_CHOICES
    ]
    runs = [*relabelled, *(("excluded_text", text, ForecastRun(ws, s)) for text, s in excluded.items())]

    def report(run: ForecastRun) -> tuple:
        mix = run.panel.agg(
            F.count_distinct("entity_id").alias("customers"), *[F.avg((F.col("state") == s).cast("double")) for s in STATES]
        ).first()
        return (*mix, *ev.forecast_scores(run.scored_pairs(2), digits=5).select(*jobs.SWEEP_SCORES).first())

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = [(rule, choice, *r) for (rule, choice, _), r in zip(runs, pool.map(report, [run for *_, run in runs]))]
    shares = ", ".join(f"{s}_share double" for s in STATES)
    return spark.createDataFrame(
        rows,
        f"rule string, choice string, customers bigint, {shares}, n bigint, weighted_f1 double, log_loss double,"
        " mae double, rmse double, r2 double",
    )


def net_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned purchases with the units brought back later; returned units without a purchase go to a table of their own."""
    ws = workspace(spark, source_dir)
    returns = ws.canonical_lines().filter("entity_id is not null and quantity < 0")
    # What can be told from a line alone is added after the match, so that it need not be shuffled.
    purchases = ws.clean_lines().filter("quantity > 0").select(*LINE_COLUMNS)
    kept, lost = match_returns(purchases, returns, lambda matched: storage.stage_table(matched, "matched-returns"))
    storage.overwrite_table(lost, ws.path("unmatched_returns"))
    detailed = cleaning.with_line_details(kept)
    return detailed.select(
        *[c for c in detailed.columns if c != "returned"],
        "returned",
        ((F.col("quantity") - F.col("returned")) * F.col("price")).alias("net_value"),
    )
