"""Scores of state and value forecasts, written as single-pass aggregates.

Every metric is one aggregate over the scored rows (partial aggregation per task, one
small row per group to merge), so scoring never shuffles row-level data. Definitions:

* accuracy: share of rows with predicted == actual.
* weighted precision: sum over classes k with n_k > 0 of (n_k / n) * tp_k / m_k, a
  class never predicted contributing 0 (n_k actual count, m_k predicted count).
* weighted F1: sum of (n_k / n) * 2 tp_k / (n_k + m_k).
* log-loss: mean of -ln(min(max(p[actual], eps), 1 - eps)), eps = 2^-52.
* MAE, RMSE and R^2 = 1 - SSE / SST; with SST = 0, R^2 is 1 when SSE = 0 and else 0.

All metrics are null when there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statecast.settings import K, LOG_LOSS_EPS


def clipped_neg_log(p: Column) -> Column:
    return -F.log(F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS)))


def _maybe_round(c: Column, digits: int | None) -> Column:
    return F.round(c, digits) if digits is not None else c


def _classification(actual: str, predicted: str, p_actual: Column | None, digits: int | None) -> tuple[list, list]:
    """Aggregates of the scores of a state forecast, and the scores from them."""
    a, p = F.col(actual), F.col(predicted)
    if p_actual is None:
        p_actual = F.when(a == 0, F.col("p_active")).when(a == 1, F.col("p_dormant")).otherwise(F.col("p_inactive"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("_hit"), F.sum(clipped_neg_log(p_actual)).alias("_ll")]
    for k in range(K):
        aggs += [
            F.count_if(a == k).alias(f"_n{k}"),
            F.count_if(p == k).alias(f"_m{k}"),
            F.count_if((a == k) & (p == k)).alias(f"_t{k}"),
        ]
    n = F.col("n")
    prec = sum(
        F.when((F.col(f"_n{k}") > 0) & (F.col(f"_m{k}") > 0), F.col(f"_n{k}") / n * F.col(f"_t{k}") / F.col(f"_m{k}")).otherwise(0.0)
        for k in range(K)
    )
    f1 = sum(
        F.when(F.col(f"_n{k}") > 0, F.col(f"_n{k}") / n * 2.0 * F.col(f"_t{k}") / (F.col(f"_n{k}") + F.col(f"_m{k}"))).otherwise(0.0)
        for k in range(K)
    )
    has = n > 0
    return aggs, [
        n.cast("long").alias("n"),
        _maybe_round(F.when(has, F.col("_hit") / n), digits).alias("accuracy"),
        _maybe_round(F.when(has, prec), digits).alias("weighted_precision"),
        _maybe_round(F.when(has, f1), digits).alias("weighted_f1"),
        _maybe_round(F.when(has, F.col("_ll") / n), digits).alias("log_loss"),
    ]


def _regression(target: str, forecast: Column, digits: int | None, tag: str = "") -> tuple[list, list]:
    """Aggregates of the errors of a value forecast, and the scores from them; ``tag`` keeps several apart."""
    err = forecast - F.col(target)
    aggs = [
        F.count(F.lit(1)).alias(f"_c{tag}"),
        F.sum(F.abs(err)).alias(f"_sae{tag}"),
        F.sum(err * err).alias(f"_sse{tag}"),
        F.var_pop(F.col(target)).alias(f"_var{tag}"),
    ]
    n, sse = F.col(f"_c{tag}"), F.col(f"_sse{tag}")
    sst = F.col(f"_var{tag}") * n
    r2 = F.when(sst > 0, 1.0 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    has = n > 0
    return aggs, [
        n.cast("long").alias("n"),
        _maybe_round(F.when(has, F.col(f"_sae{tag}") / n), digits).alias("mae"),
        _maybe_round(F.when(has, F.sqrt(sse / n)), digits).alias("rmse"),
        _maybe_round(F.when(has, r2), digits).alias("r2"),
    ]


def classification_scores(
    df: DataFrame,
    actual: str = "actual_code",
    predicted: str = "predicted_code",
    p_actual: Column | None = None,
    digits: int | None = None,
) -> DataFrame:
    """One row: n, accuracy, weighted_precision, weighted_f1, log_loss.

    ``p_actual`` is the forecast probability of the actual class; by default it is
    taken from the p_active / p_dormant / p_inactive columns.
    """
    aggs, scores = _classification(actual, predicted, p_actual, digits)
    return df.agg(*aggs).select(*scores)


def regression_scores(df: DataFrame, target: str = "actual_value", forecast: str = "forecast", digits: int | None = None) -> DataFrame:
    """One row: n, mae, rmse, r2."""
    aggs, scores = _regression(target, F.col(forecast), digits)
    return df.agg(*aggs).select(*scores)


def compare_forecasts(
    df: DataFrame, labels: tuple[str, ...], forecasts: dict[tuple[str, ...], Column], target: str = "actual_value", digits: int | None = None
) -> DataFrame:
    """Errors of several value forecasts of the same rows, all from one pass: a row for each, named by ``labels``."""
    aggs, rows = [], []
    for i, (names, forecast) in enumerate(forecasts.items()):
        more, scores = _regression(target, forecast, digits, tag=str(i))
        aggs += more
        rows.append(F.struct(*[F.lit(v).alias(k) for k, v in zip(labels, names)], *scores))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def forecast_scores(
    df: DataFrame, by: tuple[str, ...] = (), forecast: str = "expected_value", digits: int | None = None
) -> DataFrame:
    """State scores and value errors of the same rows from one pass: n, accuracy, weighted_precision, weighted_f1,
    log_loss, mae, rmse, r2; one row, or one for each group of ``by``."""
    state_aggs, state_scores = _classification("actual_code", "predicted_code", None, digits)
    value_aggs, value_scores = _regression("actual_value", F.col(forecast), digits)
    return df.groupBy(*by).agg(*state_aggs, *value_aggs).select(*by, *state_scores, *value_scores[1:])


def labelled(df: DataFrame, **labels) -> DataFrame:
    """Prefix a one-row report with literal label columns."""
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*")


def confusion_matrix(
    df: DataFrame, actual: str = "actual_code", predicted: str = "predicted_code", row_counts: bool = False
) -> DataFrame:
    """All K x K (actual, predicted) pairs with count n and row percentage pct
    (null when the actual code never occurs); with ``row_counts`` also actual_n, the rows with that actual code."""
    a, p = F.col(actual), F.col(predicted)
    cells = [(i, j) for i in range(K) for j in range(K)]
    g = df.agg(
        *[F.count_if((a == i) & (p == j)).alias(f"c{i}{j}") for i, j in cells],
        *[F.count_if(a == i).alias(f"r{i}") for i in range(K)],
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(i).alias("actual_code"),
                F.lit(j).alias("predicted_code"),
                F.col(f"c{i}{j}").cast("long").alias("n"),
                *([F.col(f"r{i}").alias("actual_n")] if row_counts else []),
                F.when(F.col(f"r{i}") > 0, 100.0 * F.col(f"c{i}{j}") / F.col(f"r{i}")).alias("pct"),
            )
            for i, j in cells
        ]
    )
    return g.select(F.inline(grid))


def state_mix(df: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Share of each state code per source column (e.g. forecast and actual), over the
    same rows: (source, state_code, n, share), all K codes per source."""
    g = df.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col(c) == k).alias(f"{s}_{k}") for s, c in sources.items() for k in range(K)],
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(s).alias("source"),
                F.lit(k).alias("state_code"),
                F.col(f"{s}_{k}").cast("long").alias("n"),
                F.when(F.col("_all") > 0, F.col(f"{s}_{k}") / F.col("_all")).alias("share"),
            )
            for s in sources
            for k in range(K)
        ]
    )
    return g.select(F.inline(grid))


def js_divergence(mix: DataFrame, p_source: str, q_source: str, zero: float = 1e-12) -> DataFrame:
    """Jensen-Shannon divergence (natural log, no square root) between two sources of a
    :func:`state_mix` table; zero shares become ``zero`` without renormalising."""
    pq = mix.groupBy("state_code").agg(
        F.max(F.when(F.col("source") == p_source, F.col("share"))).alias("p"),
        F.max(F.when(F.col("source") == q_source, F.col("share"))).alias("q"),
    )
    p = F.when(F.col("p") == 0, F.lit(zero)).otherwise(F.col("p"))
    q = F.when(F.col("q") == 0, F.lit(zero)).otherwise(F.col("q"))
    m = (p + q) / 2
    term = p * F.log(p / m) + q * F.log(q / m)
    return pq.agg(
        F.when(F.count_if(F.col("p").isNull() | F.col("q").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(0.5 * F.sum(term))
        .alias("js")
    )
