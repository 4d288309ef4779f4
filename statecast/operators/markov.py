"""Markov transition model: pooled transition counts, the K x K matrix, and state
distributions propagated h periods ahead.

Counting is one global aggregate of K x K conditional counts (partial aggregation on
every executor, a K x K row to merge), so the matrix costs one scan of the train rows
and no shuffle of them. The matrix is a small fitted model; its power is computed once
and applied to rows as a literal lookup, never per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statecast.functions import states as S
from statecast.settings import K

Matrix = list[list[float]]


def transition_counts(train: DataFrame, from_col: str = "state_code", to_col: str = "next_state_code") -> DataFrame:
    """(from_state, to_state, n) for all K x K pairs of codes; 0 where none."""
    cells = [(i, j) for i in range(K) for j in range(K)]
    agg = train.agg(
        *[F.count_if((F.col(from_col) == i) & (F.col(to_col) == j)).alias(f"n{i}{j}") for i, j in cells]
    )
    grid = F.array(
        *[F.struct(F.lit(i).alias("from_state"), F.lit(j).alias("to_state"), F.col(f"n{i}{j}").alias("n")) for i, j in cells]
    )
    return agg.select(F.inline(grid))


def transition_matrix(counts: DataFrame) -> DataFrame:
    """Counts divided by their row totals; a state never left from stays where it is.

    ``counts`` is the K x K table of :func:`transition_counts`, so the window runs over
    nine rows."""
    joined = counts.withColumn("row_n", F.sum("n").over(Window.partitionBy("from_state")))
    prob = F.when(F.col("row_n") > 0, F.col("n") / F.col("row_n")).otherwise(
        F.when(F.col("from_state") == F.col("to_state"), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return joined.select("from_state", "to_state", F.col("n").cast("long").alias("n"), prob.alias("prob"))


def collect_matrix(matrix: DataFrame, from_col: str = "from_state", to_col: str = "to_state", prob_col: str = "prob") -> Matrix:
    """The K x K matrix as nested lists (a fitted model of K x K numbers)."""
    m = [[0.0] * K for _ in range(K)]
    for r in matrix.select(from_col, to_col, prob_col).collect():
        m[r[0]][r[1]] = float(r[2])
    return m


def matmul(a: Matrix, b: Matrix) -> Matrix:
    return [[sum(a[i][k] * b[k][j] for k in range(K)) for j in range(K)] for i in range(K)]


def matrix_power(m: Matrix, h: int) -> Matrix:
    """m to the power h, by repeated multiplication from the left (h >= 0)."""
    out = [[1.0 if i == j else 0.0 for j in range(K)] for i in range(K)]
    for _ in range(h):
        out = matmul(out, m)
    return out


def matrix_literal(m: Matrix) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in m])


def row_of(m: Matrix, code: Column) -> Column:
    """Row ``code`` of a literal matrix, as a K-array."""
    return F.element_at(matrix_literal(m), code + 1)


def propagate(p0: Column, m: Column, h) -> Column:
    """Row vector ``p0`` times matrix column ``m`` (K x K array), ``h`` times.

    Written as a fold over sequence(1, h), so it costs h small vector-matrix products
    per row whatever h is.
    """
    h = h if isinstance(h, Column) else F.lit(h)

    def step(acc, _):
        return F.transform(
            F.sequence(F.lit(0), F.lit(K - 1)),
            lambda j: F.aggregate(
                F.sequence(F.lit(0), F.lit(K - 1)),
                F.lit(0.0),
                lambda s, i: s + F.element_at(acc, i + 1) * F.element_at(F.element_at(m, i + 1), j + 1),
            ),
        )

    return F.when(h <= 0, p0).otherwise(F.aggregate(F.sequence(F.lit(1), h), p0, step))


def one_hot_array(code: Column) -> Column:
    return F.array(*S.one_hot(code))


def markov_forecast(rows: DataFrame, m: Matrix, h: int) -> DataFrame:
    """Row ``state_code`` of m^h for each row: p_active, p_dormant, p_inactive and the
    most likely code (ties to the lowest)."""
    mh = matrix_power(m, h)
    p = row_of(mh, F.col("state_code"))
    return rows.withColumn("_p", p).select(
        "*",
        *S.prob_columns(F.col("_p")),
        S.argmax_array(F.col("_p")).alias("predicted_code"),
    ).drop("_p")
