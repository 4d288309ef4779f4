"""Planning jobs: what today's customers are expected to bring in the coming months.

Amounts are money, so these jobs use the panel without the logarithm of line values. Every
customer counts in the state of the latest month; how states go on follows from the transition matrix, or from a
supplied scenario. Only a few numbers for each state, country and month leave the panel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statecast.functions import states as S
from statecast.operators import markov, value as value_ops
from statecast.operators.totals import StateValues, total_quantiles
from statecast.plans.forecasting import ForecastRun
from statecast.plans.jobs import scenario_horizon
from statecast.plans.workspace import workspace
from statecast.settings import K, STATES, PanelSettings

MONEY = PanelSettings(log_value=False)

MEASURES = ("value", "quantity", "invoices")


def money_run(spark: SparkSession, source_dir: str, value_col: str = "value") -> ForecastRun:
    return ForecastRun(workspace(spark, source_dir), MONEY, value_col=value_col)


def portfolio_outlook(spark: SparkSession, source_dir: str, horizons: int = 4) -> DataFrame:
    """Expected revenue, units and invoices of each country's customers in each of the next months."""
    runs = {m: money_run(spark, source_dir, m) for m in MEASURES}
    panel, matrix = runs["value"].panel, runs["value"].matrix()
    customers = panel_end(panel).groupBy("country").agg(*[F.count_if(F.col("state_code") == k).alias(f"n{k}") for k in range(K)])
    cells = []
    for measure, run in runs.items():
        for h in range(1, horizons + 1):
            amounts = np.array(markov.matrix_power(matrix, h)) @ np.array(run.averages())
            expected = sum(F.col(f"n{k}") * F.lit(float(amounts[k])) for k in range(K))
            cells.append(F.struct(F.lit(measure).alias("measure"), F.lit(h).alias("horizon"), expected.alias("expected")))
    total = sum(F.col(f"n{k}") for k in range(K))
    return customers.select("country", total.alias("customers"), F.inline(F.array(*cells))).select(
        "country", "measure", "horizon", "customers", "expected"
    )


def panel_end(panel: DataFrame) -> DataFrame:
    """Every customer's row in the latest period."""
    latest = panel.agg(F.max("period_start")).first()[0]
    return panel.filter(F.col("period_start") == F.lit(latest))


def states_now(panel: DataFrame) -> list[int]:
    row = panel_end(panel).agg(*[F.count_if(F.col("state_code") == k) for k in range(K)]).first()
    return list(row)


def revenue_range(spark: SparkSession, source_dir: str, horizons: int = 4) -> DataFrame:
    """Expected, low, middle and high total revenue of all customers in each of the next months.

    Customers are taken to act independently of each other: each spends what one train row of its later state did.
    """
    run = money_run(spark, source_dir)
    values, customers = StateValues.of(run.train), np.array(states_now(run.panel))
    rows = []
    for h in range(1, horizons + 1):
        chances = np.array(markov.matrix_power(run.matrix(), h))
        mean, levels = total_quantiles(values, customers, chances, (0.05, 0.5, 0.95))
        rows.append((h, int(customers.sum()), mean, *levels))
    return spark.createDataFrame(rows, "horizon int, customers bigint, expected double, low double, middle double, high double")


def scenario_value_forecast(spark: SparkSession, source_dir: str, horizons: int = 4) -> DataFrame:
    """Customers in each state and revenue under each supplied scenario, beside the revenue under the fitted matrix."""
    run = money_run(spark, source_dir)
    averages, matrix, now = run.averages(), run.matrix(), states_now(run.panel)
    customers = S.pick(F.array(*[F.lit(n) for n in now]), S.state_code(F.col("from_state")))
    fitted = [
        float(np.array(now) @ np.array(markov.matrix_power(matrix, h)) @ np.array(averages)) for h in range(1, horizons + 1)
    ]
    expected = [F.sum(customers * F.col(f"p_{s}")).alias(f"expected_{s}") for s in STATES]
    value = value_ops.expected_value([F.col(f"expected_{s}") for s in STATES], [F.lit(a) for a in averages])
    return (
        scenario_horizon(spark, source_dir, horizons)
        .groupBy("scenario_id", "horizon")
        .agg(*expected)
        .withColumn("expected_value", value)
        .withColumn("fitted_value", F.element_at(F.array(*map(F.lit, fitted)), F.col("horizon")))
    )
