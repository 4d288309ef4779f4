"""Batch jobs over a folder of source tables, one function per job.

Every job takes ``(spark, source_dir)``, reads the workbook sheets (and, where named,
the scenario, run-settings or feed tables) from that folder, and returns a DataFrame.
Defaults are the monthly workload: horizon 2, look-back 2, 80/20 split per customer,
log of line value on, outlier quantile 0.975, seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.functions import periods as P
from statecast.functions import states as S
from statecast.operators import baselines, boosted, cleaning, evaluation as ev, markov, panel as panel_ops, value as value_ops
from statecast.plans.forecasting import FEATURE_TABLE_COLUMNS, ForecastRun
from statecast.plans.workspace import workspace
from statecast.settings import FULL_FEATURES, K, STATES, BoostSettings, PanelSettings

MONTHLY = PanelSettings()
WEEKLY = PanelSettings(freq="W")

_RUNS: dict = {}


def forecast_run(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY, boost: BoostSettings = BoostSettings()) -> ForecastRun:
    ws = workspace(spark, source_dir)
    key = (id(ws), settings, boost)
    run = _RUNS.get(key)
    if run is None or run.ws is not ws:
        run = ForecastRun(ws, settings, boost)
        _RUNS[key] = run
    return run


def _panel(spark, source_dir, settings=MONTHLY) -> DataFrame:
    return workspace(spark, source_dir).panel(settings)


# --- lines ---------------------------------------------------------------------------


def ingest_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sheets read with a declared schema, combined by column name, each distinct
    line kept once, written as the canonical lines table."""
    return workspace(spark, source_dir).write_canonical_lines()


def sample_workbook_lines(spark: SparkSession, source_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Seeded sample of about half of the distinct lines."""
    return cleaning.sample_lines(workspace(spark, source_dir).canonical_lines(), fraction, seed)


def clean_workbook_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid lines with event date, month and line value."""
    return workspace(spark, source_dir).clean_lines()


def trim_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines at or below the exact 0.975 quantile of line value."""
    return workspace(spark, source_dir).trimmed_lines()


def approx_outlier_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 0.975 quantile of line value with its kept and dropped counts."""
    return cleaning.approx_outlier_trim(workspace(spark, source_dir).clean_lines())


def line_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines removed by each cleaning rule, in rule order."""
    ws = workspace(spark, source_dir)
    return cleaning.line_quality_report(ws.raw_lines(), ws.threshold())


def period_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month, two-month, week and two-week period of each invoice day."""
    ws = workspace(spark, source_dir)
    anchor = F.lit(ws.anchor()).cast("date")
    d = F.col("event_date")
    days = ws.clean_lines().select("event_date").distinct()
    return days.select(
        d,
        P.month_start(d).alias("month_start"),
        P.month_label(P.month_start(d)).alias("month_label"),
        P.bimonth_start(d).alias("bimonth_start"),
        P.bimonth_label(P.bimonth_start(d)).alias("bimonth_label"),
        P.week_start(d).alias("week_start"),
        P.day_label(P.week_start(d)).alias("week_label"),
        P.biweek_start(d, anchor).alias("biweek_start"),
        P.day_label(P.biweek_start(d, anchor)).alias("biweek_label"),
    )


def monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: summed log value, units, invoices, ratios, first country."""
    return panel_ops.period_snapshot(workspace(spark, source_dir).trimmed_lines(), True).select(*panel_ops.SNAPSHOT_COLUMNS)


# --- panel ---------------------------------------------------------------------------


def build_monthly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dense monthly panel, written as a table keyed by (entity_id, period_start)."""
    return workspace(spark, source_dir).write_panel(MONTHLY).select(*panel_ops.PANEL_COLUMNS)


def build_weekly_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dense weekly panel (Monday weeks, dormancy after 52 weeks), written as a table."""
    return workspace(spark, source_dir).write_panel(WEEKLY).select(*panel_ops.PANEL_COLUMNS)


def densified_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer x every observed month, measures zero-filled, country filled."""
    return _panel(spark, source_dir).select(
        "entity_id", "period_start", "period_label", *panel_ops.MEASURES, "country"
    )


def purchase_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel(spark, source_dir).select("entity_id", "period_start", "first_active", "last_active", "recency")


def trailing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel(spark, source_dir).select("entity_id", "period_start", "trailing_mean", "trailing_active", "trailing_stddev")


def labelled_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel(spark, source_dir).select(
        "entity_id", "period_start", "state", "state_code", "next_state", "next_state_code", "next_observed"
    )


def split_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _panel(spark, source_dir).select("entity_id", "period_start", "is_train")


def smallest_customers(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Every panel row of the ``n`` customers with the smallest ids."""
    return panel_ops.first_entities(_panel(spark, source_dir).select(*panel_ops.PANEL_COLUMNS), n)


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).feature_table()


def state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows (customer-periods) per state and their share."""
    panel = _panel(spark, source_dir)
    g = panel.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("state") == s).alias(s) for s in STATES])
    grid = F.array(
        *[
            F.struct(
                F.lit(s).alias("state"),
                F.col(s).cast("long").alias("rows"),
                F.when(F.col("_all") > 0, F.col(s) / F.col("_all")).alias("share"),
            )
            for s in STATES
        ]
    )
    return g.select(F.inline(grid))


# --- Markov path ---------------------------------------------------------------------


def transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).transition_counts()


def transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).transition_table()


def class_weight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced weight of every train row by its next state."""
    run = forecast_run(spark, source_dir)
    train = run.train.select("entity_id", "period_start", "next_state_code")
    weights = boosted.class_weights(boosted.label_counts(train, "next_state_code"))
    return boosted.with_class_weights(train, "next_state_code", weights)


def state_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).averages_table()


def aligned_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows paired with the same customer's test row two months later."""
    return forecast_run(spark, source_dir).pairs().select(
        "entity_id", "period_start", "target_period", "state_code", "actual_code", "actual_value"
    )


def markov_next_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).markov_next_state().select(
        "entity_id", "period_start", "state_code", "p_active", "p_dormant", "p_inactive", "predicted_code", "next_state_code"
    )


def markov_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).markov_horizon().select(
        "entity_id", "period_start", "horizon", "state_code", "p_active", "p_dormant", "p_inactive", "predicted_code"
    )


def value_soft(spark: SparkSession, source_dir: str) -> DataFrame:
    run = forecast_run(spark, source_dir)
    return value_ops.soft_value(run.markov_horizon(), run.averages()).select(
        "entity_id", "period_start", "p_active", "p_dormant", "p_inactive", "expected_value"
    )


def value_hard(spark: SparkSession, source_dir: str) -> DataFrame:
    run = forecast_run(spark, source_dir)
    return value_ops.hard_value(run.markov_horizon(), run.averages()).select(
        "entity_id", "period_start", "predicted_code", "value_hard"
    )


def latest_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected value of every customer two months after the latest month, from the
    Markov matrix and the state averages."""
    run = forecast_run(spark, source_dir)
    panel = run.panel
    latest = panel.agg(F.max("period_start")).first()[0]
    rows = panel.filter(F.col("period_start") == F.lit(latest))
    fc = value_ops.soft_value(run.markov_horizon(rows=rows), run.averages())
    return fc.select(
        "entity_id",
        "period_start",
        S.state_name(F.col("state_code")).alias("state"),
        "p_active",
        "p_dormant",
        "p_inactive",
        S.state_name(F.col("predicted_code")).alias("predicted_state"),
        "expected_value",
    )


def markov_next_state_report(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = forecast_run(spark, source_dir).markov_next_state()
    return ev.classification_scores(rows, actual="next_state_code")


def next_state_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = forecast_run(spark, source_dir).markov_next_state()
    return ev.confusion_matrix(rows, actual="next_state_code")


def horizon_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion of the most likely Markov state h periods ahead against the state that
    actually occurred then, on test pairs: counts and row percentages."""
    pairs = forecast_run(spark, source_dir).scored_pairs()
    return ev.confusion_matrix(pairs, actual="actual_code", predicted="predicted_code")


def boosted_horizon_confusion(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    """Confusion of the boosted model's most likely state h periods ahead (rolled out
    from its fitted next-state trees) against the state that actually occurred then, on
    test pairs: counts and row percentages."""
    t = state_pairs(forecast_run(spark, source_dir, settings))
    return ev.confusion_matrix(t, actual="actual_code", predicted="boosted_code")


def markov_horizon_report(spark: SparkSession, source_dir: str) -> DataFrame:
    run = forecast_run(spark, source_dir)
    return ev.labelled(ev.classification_scores(run.scored_pairs(), digits=5), horizon=run.settings.horizon)


def markov_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = forecast_run(spark, source_dir).scored_pairs()
    forecasts = {("soft",): F.col("expected_value"), ("hard",): F.col("value_hard")}
    return ev.compare_forecasts(pairs, ("method",), forecasts, digits=5)


def state_mix_drift(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    pairs = forecast_run(spark, source_dir, settings).scored_pairs()
    return ev.state_mix(pairs, {"markov": "predicted_code", "actual": "actual_code"})


def js_divergence(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    return ev.js_divergence(state_mix_drift(spark, source_dir, settings), "markov", "actual")


def state_mix_drift_boosted(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    """Share of each state among the Markov and boosted most likely states h periods
    ahead and among the states that actually occurred, over the same test pairs, with
    each forecast's Jensen-Shannon divergence from the actual mix (null on the actual
    rows)."""
    t = state_pairs(forecast_run(spark, source_dir, settings))
    mix = ev.state_mix(t, {"markov": "markov_code", "boosted": "boosted_code", "actual": "actual_code"}).persist()
    js = ev.js_divergence(mix, "markov", "actual").select(F.lit("markov").alias("source"), "js").unionByName(
        ev.js_divergence(mix, "boosted", "actual").select(F.lit("boosted").alias("source"), "js")
    )
    out = mix.join(F.broadcast(js), "source", "left").select(
        "source", "state_code", "n", "share", F.col("js").alias("js_to_actual")
    )
    return small_result(out, mix)


def horizon_sweep(spark: SparkSession, source_dir: str, horizons: int = 12) -> DataFrame:
    """State distribution and expected value 1..12 periods ahead from each state."""
    run = forecast_run(spark, source_dir)
    m = markov.matrix_literal(run.matrix())
    avgs = [F.lit(a) for a in run.averages()]
    grid = run.transition_table().filter(F.col("to_state") == 0).select(F.col("from_state"))
    rows = grid.select("from_state", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    p = markov.propagate(markov.one_hot_array(F.col("from_state")), m, F.col("horizon"))
    return rows.withColumn("_p", p).select(
        "from_state",
        "horizon",
        *S.prob_columns(F.col("_p")),
        S.argmax_array(F.col("_p")).alias("predicted_code"),
        value_ops.expected_value([F.col("_p")[k] for k in range(K)], avgs).alias("expected_value"),
    )


#: Scores by which horizons, period lengths and rules are compared.
SWEEP_SCORES = ("n", "weighted_f1", "log_loss", "mae", "rmse", "r2")


def horizon_report_sweep(spark: SparkSession, source_dir: str, horizons=(2, 3, 4)) -> DataFrame:
    """Markov state and state-average value scores at several horizons."""
    run = forecast_run(spark, source_dir)
    parts = []
    for h in horizons:
        parts.append(ev.forecast_scores(run.scored_pairs(h), digits=5).select(F.lit(h).alias("horizon"), *SWEEP_SCORES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scenario_horizon(spark: SparkSession, source_dir: str, horizons: int = 4) -> DataFrame:
    """Each supplied scenario matrix propagated 1..4 periods from each state."""
    from statecast.sources.tables import read_scenarios

    sc = read_scenarios(spark, source_dir).dropDuplicates(["scenario_id", "from_state", "to_state"])
    cells = sc.select(
        "scenario_id",
        S.state_code(F.col("from_state")).alias("i"),
        S.state_code(F.col("to_state")).alias("j"),
        "prob",
    ).filter(F.col("i").isNotNull() & F.col("j").isNotNull())
    per = cells.groupBy("scenario_id").agg(
        *[
            F.max(F.when((F.col("i") == i) & (F.col("j") == j), F.col("prob"))).alias(f"c{i}{j}")
            for i in range(K)
            for j in range(K)
        ],
        *[F.count_if(F.col("i") == i).alias(f"r{i}") for i in range(K)],
    )
    m = F.array(
        *[
            F.array(
                *[
                    F.when(F.col(f"r{i}") == 0, F.lit(1.0 if i == j else 0.0)).otherwise(F.coalesce(F.col(f"c{i}{j}"), F.lit(0.0)))
                    for j in range(K)
                ]
            )
            for i in range(K)
        ]
    )
    rows = per.select(
        "scenario_id",
        m.alias("_m"),
        F.explode(F.sequence(F.lit(0), F.lit(K - 1))).alias("_from"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
    p = markov.propagate(markov.one_hot_array(F.col("_from")), F.col("_m"), F.col("horizon"))
    return rows.withColumn("_p", p).select(
        "scenario_id",
        S.state_name(F.col("_from")).alias("from_state"),
        "horizon",
        *S.prob_columns(F.col("_p")),
        S.state_name(S.argmax_array(F.col("_p"))).alias("predicted_state"),
    )


# --- baselines -----------------------------------------------------------------------


def persistence_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return baselines.persistence(forecast_run(spark, source_dir).train)


def random_state_baseline(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    run = forecast_run(spark, source_dir)
    return baselines.random_states(run.test, run.state_rows(), seed)


def entity_running_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return baselines.entity_running_mode(forecast_run(spark, source_dir).train)


def global_running_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return baselines.global_running_mode(forecast_run(spark, source_dir).train)


def horizon_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).horizon_training_set()


FEATURE_COLUMNS = FEATURE_TABLE_COLUMNS


# --- boosted models ------------------------------------------------------------------


def _prob_renames(prefix: str) -> dict:
    return {f"{prefix}{k}": f"p_{s}" for k, s in enumerate(STATES)}


def fit_boosted_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit (or load) the class-weighted boosted transition model; one row per state code
    with its train label count, whether it was fitted, and the train log-loss."""
    run = forecast_run(spark, source_dir)
    model = run.transition_model()
    ll = boosted.train_log_loss(model, run.feature_table().filter(F.col("is_train")))
    rows = [(k, int(model.train_rows[k]), bool(model.fitted[k]), ll) for k in range(K)]
    return spark.createDataFrame(rows, "state_code int, train_rows bigint, fitted boolean, train_log_loss double")


def boosted_next_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).boosted_next_state().select(
        "entity_id", "period_start", "p_active", "p_dormant", "p_inactive", "predicted_code", "next_state_code"
    )


def boosted_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).boosted_horizon().select(
        "entity_id", "period_start", "horizon", "p_active", "p_dormant", "p_inactive", "predicted_code"
    )


def fit_state_regressors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit (or load) one value regressor per state; one row per state code."""
    reg = forecast_run(spark, source_dir).value_regressors()
    rows = [(k, int(reg.train_rows[k]), reg.kinds[k], reg.train_rmse[k]) for k in range(K)]
    return spark.createDataFrame(rows, "state_code int, train_rows bigint, kind string, train_rmse double")


def value_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_run(spark, source_dir).value_per_state().select(
        "entity_id", "period_start", "v_active", "v_dormant", "v_inactive"
    )


def _soft(prefix: str) -> F.Column:
    return value_ops.expected_value([F.col(f"{prefix}{k}") for k in range(K)], [F.col(f"v_{s}") for s in STATES])


def value_regression_soft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected value two months ahead from state-regressor values weighted by Markov
    and boosted horizon probabilities; one row per (test row, model)."""
    t = forecast_run(spark, source_dir).scored_table()
    rows = F.array(
        F.struct(F.lit("markov").alias("model"), _soft("markov_p").alias("expected_value")),
        F.struct(F.lit("boosted").alias("model"), _soft("boosted_p").alias("expected_value")),
    )
    return t.select("entity_id", "period_start", F.inline(rows))


def direct_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """One boosted regressor from features at t to the value at t + 2, on test pairs."""
    run = forecast_run(spark, source_dir)
    test = run.horizon_training_set(split=False)
    return boosted.direct_forecast(run.direct_model(), test, FULL_FEATURES).select(
        "entity_id", "period_start", "target", "forecast"
    )


def _markov_next(run: ForecastRun) -> DataFrame:
    return run.markov_next_state()


def next_state_report(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    run = forecast_run(spark, source_dir, settings)
    mk = ev.labelled(ev.classification_scores(_markov_next(run), actual="next_state_code"), model="markov")
    bs = ev.labelled(ev.classification_scores(run.boosted_next_state(), actual="next_state_code"), model="boosted")
    return mk.unionByName(bs)


def baseline_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markov and boosted on test rows; persistence and both running modes on train rows."""
    run = forecast_run(spark, source_dir)
    parts = [
        ("markov", "test", _markov_next(run)),
        ("boosted", "test", run.boosted_next_state()),
        ("persistence", "train", baselines.persistence(run.train)),
        ("global_mode", "train", baselines.global_running_mode(run.train)),
        ("entity_mode", "train", baselines.entity_running_mode(run.train)),
    ]
    out = None
    for model, split, rows in parts:
        s = ev.classification_scores(rows, actual="next_state_code").select("n", "weighted_precision", "weighted_f1", "log_loss")
        s = ev.labelled(s, model=model, split=split)
        out = s if out is None else out.unionByName(s)
    return out


def small_result(out: DataFrame, *cached: DataFrame) -> DataFrame:
    """Evaluate a report of a few rows (one per model, mapping or state), release the
    tables cached to score it, and return those rows as a DataFrame."""
    rows = out.collect()
    for c in cached:
        c.unpersist()
    return out.sparkSession.createDataFrame(rows, out.schema)


def state_pairs(run: ForecastRun) -> DataFrame:
    """Test pairs with every state forecast; no value model is needed for them."""
    return run.state_table().filter(F.col("has_partner"))


def value_pairs(run: ForecastRun) -> DataFrame:
    """Test pairs with every state forecast and each state's value."""
    return run.scored_table().filter(F.col("has_partner"))


def horizon_state_report(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    run = forecast_run(spark, source_dir, settings)
    t = state_pairs(run)
    out = None
    for model in ("markov", "boosted"):
        rows = t.withColumnsRenamed(_prob_renames(f"{model}_p")).withColumnRenamed(f"{model}_code", "predicted_code")
        s = ev.classification_scores(rows, digits=5).select("n", "weighted_precision", "weighted_f1", "log_loss")
        s = ev.labelled(s, model=model, horizon=run.settings.horizon)
        out = s if out is None else out.unionByName(s)
    return out


def value_forecasts(run: ForecastRun) -> dict[tuple[str, str], F.Column]:
    """Each transition model with each value mapping, as expressions over the scored table."""
    avgs = [F.lit(a) for a in run.averages()]
    forecasts = {}
    for model in ("markov", "boosted"):
        probs = [F.col(f"{model}_p{k}") for k in range(K)]
        forecasts[model, "averages"] = value_ops.expected_value(probs, avgs)
        forecasts[model, "regressors"] = _soft(f"{model}_p")
    return forecasts


def horizon_value_report(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    """Value error h periods ahead for {markov, boosted} x {averages, regressors}."""
    run = forecast_run(spark, source_dir, settings)
    return ev.compare_forecasts(value_pairs(run), ("model", "mapping"), value_forecasts(run), digits=5)


def true_state_value_error(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    """Value error when the regressor of the state that really occurred is used."""
    run = forecast_run(spark, source_dir, settings)
    t = value_pairs(run)
    v = F.array(*[F.col(f"v_{s}") for s in STATES])
    t = t.withColumn("forecast", S.pick(v, F.col("actual_code")))
    return ev.regression_scores(t, digits=5)


def predicted_active_value_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-regressor value error on pairs whose horizon forecast is active, for the
    Markov, boosted and random-state forecasts."""
    run = forecast_run(spark, source_dir)
    t = value_pairs(run)
    out = None
    for model in ("markov", "boosted", "random"):
        if model == "random":
            rows = t.filter(F.col("random_code") == 0).withColumn("forecast", F.col("v_active"))
        else:
            rows = t.filter(F.col(f"{model}_code") == 0).withColumn("forecast", _soft(f"{model}_p"))
        s = ev.labelled(ev.regression_scores(rows, digits=5), model=model)
        out = s if out is None else out.unionByName(s)
    return out


def boosted_latest_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer's latest period with the stored boosted transition model and
    value regressors, write the scores as a table, and return them."""
    from statecast import storage

    run = forecast_run(spark, source_dir)
    ft = run.feature_table()
    latest = run.panel.agg(F.max("period_start")).first()[0]
    rows = ft.filter(F.col("period_start") == F.lit(latest))
    fc = run.transition_model().horizon(rows, run.settings.horizon)
    fc = run.value_regressors().predict(fc)
    fc = fc.withColumn("expected_value", _soft_from_p())
    scores = fc.select("entity_id", "period_start", "p_active", "p_dormant", "p_inactive", "predicted_code", "expected_value")
    return storage.overwrite_table(scores, run.ws.path("scores", "boosted_latest"))


def _soft_from_p() -> F.Column:
    return value_ops.expected_value(value_ops.prob_cols(), [F.col(f"v_{s}") for s in STATES])
