"""End-to-end runs: panel export and load, frequency and settings sweeps, the main
forecast run, the ablation, and the walkthrough run from a prepared panel."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast import storage
from statecast.operators import boosted, evaluation as ev, panel as panel_ops, value as value_ops
from statecast.plans import jobs
from statecast.plans.forecasting import ForecastRun
from statecast.plans.workspace import panel_key, workspace
from statecast.settings import FREQUENCIES, FULL_FEATURES, K, REDUCED_FEATURES, STATES, BoostSettings, InvalidFrequency, PanelSettings
from statecast.sources import panel_files
from statecast.sources.tables import read_run_configs

MONTHLY = PanelSettings()
WEEKLY = PanelSettings(freq="W")


def export_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the monthly panel as CSV into a folder whose name ends in the frequency and
    return the folder read back with the panel's column types."""
    ws = workspace(spark, source_dir)
    folder = panel_files.export_folder(ws.path("exports", "panel"), MONTHLY.freq)
    panel_files.write_panel_csv(ws.panel(MONTHLY), folder)
    return panel_files.read_panel_csv(spark, folder)


def load_prepared_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the monthly panel export back as model input (exporting it first if needed)."""
    ws = workspace(spark, source_dir)
    folder = panel_files.export_folder(ws.path("exports", "panel"), MONTHLY.freq)
    try:
        return panel_files.load_panel(spark, folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    export_panel(spark, source_dir)
    return panel_files.load_panel(spark, folder)


def _panel_summary(ws, settings: PanelSettings) -> DataFrame:
    panel = ws.panel(settings)
    g = panel.agg(
        F.count_distinct("entity_id").alias("customers"),
        F.count_distinct("period_start").alias("periods"),
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("state") == s).alias(s) for s in STATES],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("state"),
                F.col(s).cast("long").alias("rows"),
                F.when(F.col("_all") > 0, F.col(s) / F.col("_all")).alias("share"),
            )
            for s in STATES
        ]
    )
    return g.select(
        F.lit(settings.freq).alias("freq"), "customers", "periods", F.inline(rows)
    ).select("freq", "state", F.col("customers").cast("long"), F.col("periods").cast("long"), "rows", "share")


def frequency_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, periods and state mix of the panel at each period length."""
    ws = workspace(spark, source_dir)
    ws.canonical_lines()
    settings = [MONTHLY.with_(freq=f) for f in FREQUENCIES]
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        parts = list(pool.map(lambda s: (s, ws.panel(s)), settings))
    out = None
    for s, _ in parts:
        part = _panel_summary(ws, s)
        out = part if out is None else out.unionByName(part)
    return out


def markov_frequency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markov state and state-average value scores two periods ahead at each period
    length (month, two months, week, two weeks), one row per length."""
    ws = workspace(spark, source_dir)
    ws.canonical_lines()
    settings = [MONTHLY.with_(freq=f) for f in FREQUENCIES]
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        list(pool.map(ws.panel, settings))
    out = None
    for s in settings:
        scores = ev.forecast_scores(jobs.forecast_run(spark, source_dir, s).scored_pairs(), digits=5)
        part = scores.select(F.lit(s.freq).alias("freq"), F.lit(s.horizon).alias("horizon"), *jobs.SWEEP_SCORES)
        out = part if out is None else out.unionByName(part)
    return out


def _config_settings(row) -> PanelSettings:
    return PanelSettings(
        freq=row["freq"],
        horizon=int(row["horizon"]),
        lookback=int(row["lookback"]),
        train_ratio=float(row["train_ratio"]),
        log_value=bool(row["log_value"]),
        outlier_quantile=float(row["outlier_quantile"]),
        test_mode=bool(row["test_mode"]),
        half_sample=bool(row["half_sample"]),
        seed=int(row["seed"]),
    )


SWEEP_SCHEMA = "config_id bigint, status string, n bigint, weighted_precision double, weighted_f1 double, log_loss double"


def config_sweep(spark: SparkSession, source_dir: str, parallel: int = 4) -> DataFrame:
    """For every stored run configuration: build its panel and score the Markov state
    forecast at its horizon on test pairs. A configuration with an unknown frequency
    is reported as ``invalid_freq`` and the others still run."""
    ws = workspace(spark, source_dir)
    ws.canonical_lines()
    configs = read_run_configs(spark, source_dir).orderBy("config_id").collect()
    valid = {}
    for row in configs:
        try:
            valid[row["config_id"]] = _config_settings(row)
        except InvalidFrequency:
            continue

    def score(row):
        settings = valid.get(row["config_id"])
        if settings is None:
            return (row["config_id"], "invalid_freq", None, None, None, None)
        run = ForecastRun(ws, settings)
        r = ev.classification_scores(run.scored_pairs(), digits=5).first()
        return (row["config_id"], "ok", r["n"], r["weighted_precision"], r["weighted_f1"], r["log_loss"])

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        # Configurations that differ in the horizon alone share a panel, which is built once.
        list(pool.map(ws.panel, {panel_key(s): s for s in valid.values()}.values()))
        rows = list(pool.map(score, configs))
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def _long(df: DataFrame, report: str, ids: list[str], metrics: list[str]) -> DataFrame:
    base = df.select(F.lit(report).alias("report"), *[F.col(c).cast("string").alias(c) for c in ids], "n", *metrics)
    key = F.concat_ws("/", *[F.col(c) for c in ids]) if ids else F.lit("")
    return base.select("report", key.alias("model"), "n", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m")).select(
        "report", "model", F.col("n").cast("long").alias("n"), "m.metric", "m.value"
    )


def main_forecast_run(spark: SparkSession, source_dir: str, settings: PanelSettings = MONTHLY) -> DataFrame:
    """The main run: panel, split, Markov and boosted transition models, two-period
    roll-out, both value mappings, and every score, as (report, model, n, metric, value)."""
    cls = ["accuracy", "weighted_precision", "weighted_f1", "log_loss"]
    parts = [
        _long(jobs.next_state_report(spark, source_dir, settings), "next_state", ["model"], cls),
        _long(jobs.horizon_state_report(spark, source_dir, settings), "horizon_state", ["model"], cls[1:]),
        _long(jobs.horizon_value_report(spark, source_dir, settings), "horizon_value", ["model", "mapping"], ["mae", "rmse", "r2"]),
        _long(jobs.true_state_value_error(spark, source_dir, settings), "true_state_value", [], ["mae", "rmse", "r2"]),
        _long(jobs.state_mix_drift(spark, source_dir, settings).withColumn("state_code", F.col("state_code")), "state_mix", ["source", "state_code"], ["share"]),
        jobs.js_divergence(spark, source_dir, settings).select(
            F.lit("js_divergence").alias("report"), F.lit("markov").alias("model"), F.lit(None).cast("long").alias("n"), F.lit("js").alias("metric"), F.col("js").alias("value")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_forecast_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main run on the weekly panel: horizon two weeks, dormancy after 52 weeks
    without a purchase; same reports as the monthly run, to compare period lengths."""
    return main_forecast_run(spark, source_dir, WEEKLY)


ABLATION_SCHEMA = "arm string, population string, n bigint, mae double, rmse double, r2 double"


def ablation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three arms of value forecasting two periods ahead: reduced features (boosted
    transitions and state regressors refit on five features, scored where the forecast
    horizon state is active), random states (drawn states with the full-feature
    regressors, same population rule) and direct regression (all test pairs)."""
    run = jobs.forecast_run(spark, source_dir)
    run.fit_models(FULL_FEATURES, REDUCED_FEATURES, direct=True)

    reduced = run.horizon_table(features=REDUCED_FEATURES, random_seed=None).filter(F.col("has_partner"))
    reduced = reduced.filter(F.col("boosted_code") == 0).withColumn(
        "forecast", value_ops.expected_value([F.col(f"boosted_p{k}") for k in range(K)], [F.col(f"v_{s}") for s in STATES])
    )
    rnd = run.scored_table().filter(F.col("has_partner") & (F.col("random_code") == 0))
    rnd = rnd.withColumn("forecast", F.col("v_active"))
    direct = jobs.direct_value_forecast(spark, source_dir).withColumnRenamed("target", "actual_value")

    arms = [
        ("reduced_features", "predicted_active", reduced),
        ("random_state", "predicted_active", rnd),
        ("direct", "all", direct),
    ]
    out = None
    for arm, population, rows in arms:
        s = ev.labelled(ev.regression_scores(rows, digits=5), arm=arm, population=population)
        out = s if out is None else out.unionByName(s)
    return out


def prepared_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly panel export as model input with its split, stored so that models and reports do not parse the text again."""
    loaded = panel_ops.temporal_split(load_prepared_panel(spark, source_dir), MONTHLY.train_ratio)
    return storage.stage_table(loaded, "prepared-panel")


def prepared_panel_forecast(spark: SparkSession, source_dir: str, h: int = 3) -> DataFrame:
    """Walkthrough from a prepared monthly panel export: unweighted boosted classifier,
    three-period roll-outs without renormalising, accuracy scores and value mappings,
    as (report, model, n, metric, value)."""
    ws = workspace(spark, source_dir)
    panel = prepared_panel(spark, source_dir)
    run = ForecastRun(ws, MONTHLY.with_(horizon=h), BoostSettings(balanced=False), panel=panel, tag="prepared")
    run.fit_models()
    t = run.horizon_table(h=h, boosted_model=False, random_seed=None).filter(F.col("has_partner"))
    t = run.transition_model().horizon(t, h, renormalise=False)
    avgs = [F.lit(a) for a in run.averages()]
    vals = [F.col(f"v_{s}") for s in STATES]
    mk = [F.col(f"markov_p{k}") for k in range(K)]
    bs = [F.col(f"p_{s}") for s in STATES]
    t = t.select(
        "actual_code",
        "actual_value",
        "markov_code",
        "predicted_code",
        *[c.alias(f"mk{k}") for k, c in enumerate(mk)],
        *[c.alias(f"bs{k}") for k, c in enumerate(bs)],
        value_ops.expected_value(mk, avgs).alias("markov_averages"),
        value_ops.expected_value(mk, vals).alias("markov_regressors"),
        value_ops.expected_value(bs, avgs).alias("boosted_averages"),
        value_ops.expected_value(bs, vals).alias("boosted_regressors"),
    )
    t = storage.stage_table(t, "prepared-scores")
    parts = []
    for model_name, code, prefix in (("markov", "markov_code", "mk"), ("boosted", "predicted_code", "bs")):
        rows = t.withColumnsRenamed({f"{prefix}{k}": f"p_{s}" for k, s in enumerate(STATES)}).withColumnRenamed(code, "predicted")
        s = ev.classification_scores(rows.drop("predicted_code") if code != "predicted_code" else rows, predicted="predicted")
        parts.append(_long(ev.labelled(s, model=model_name), "horizon_state", ["model"], ["accuracy", "log_loss"]))
        for mapping in ("averages", "regressors"):
            r = ev.regression_scores(t, forecast=f"{model_name}_{mapping}")
            parts.append(_long(ev.labelled(r, model=model_name, mapping=mapping), "horizon_value", ["model", "mapping"], ["mae", "rmse", "r2"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return jobs.small_result(out)
