"""Value mappings: from a state distribution to an expected value.

* State averages: the mean same-period value of each state on train rows; the soft
  forecast is sum_k p_k * average_k, the hard forecast the average of the most likely
  state.
* State regressors (see :mod:`statecast.operators.boosted`): per-state predictions
  v_k for the row, combined as sum_k p_k * v_k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statecast.settings import K, STATES


def state_averages(train: DataFrame, value_col: str = "value") -> DataFrame:
    """(state_code, state, n, average) for all K states; 0 average when a state has no rows."""
    g = train.agg(
        *[F.count_if(F.col("state_code") == k).alias(f"n{k}") for k in range(K)],
        *[F.avg(F.when(F.col("state_code") == k, F.col(value_col))).alias(f"a{k}") for k in range(K)],
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(k).alias("state_code"),
                F.lit(STATES[k]).alias("state"),
                F.col(f"n{k}").cast("long").alias("n"),
                F.coalesce(F.col(f"a{k}"), F.lit(0.0)).alias("average"),
            )
            for k in range(K)
        ]
    )
    return g.select(F.inline(grid))


def collect_averages(averages: DataFrame) -> list[float]:
    out = [0.0] * K
    for r in averages.select("state_code", "average").collect():
        out[r[0]] = float(r[1])
    return out


def expected_value(probs: list[Column], values: list[Column]) -> Column:
    """sum_k p_k * v_k."""
    total = probs[0] * values[0]
    for p, v in zip(probs[1:], values[1:]):
        total = total + p * v
    return total


def prob_cols() -> list[Column]:
    return [F.col(f"p_{s}") for s in STATES]


def soft_value(df: DataFrame, averages: list[float], name: str = "expected_value") -> DataFrame:
    return df.withColumn(name, expected_value(prob_cols(), [F.lit(float(a)) for a in averages]))


def hard_value(df: DataFrame, averages: list[float], code_col: str = "predicted_code", name: str = "value_hard") -> DataFrame:
    lookup = F.array(*[F.lit(float(a)) for a in averages])
    return df.withColumn(name, F.element_at(lookup, F.col(code_col) + 1))
