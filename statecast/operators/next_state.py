"""Models of the next state, whatever they are fitted with, and their roll-out over several periods.

A model only has to say how likely each next state is for a row if its state were a given one
(:meth:`NextStateModel.raw_scores`). One-step forecasts and forecasts further ahead follow from that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statecast.functions import states as S
from statecast.settings import K, STATES


def assemble(df: DataFrame, inputs: list[Column], out: str) -> DataFrame:
    """Add a dense feature vector column built from the given double expressions."""
    names = [f"_{out}_{i}" for i in range(len(inputs))]
    tmp = df.select("*", *[c.cast("double").alias(n) for c, n in zip(inputs, names)])
    va = VectorAssembler(inputCols=names, outputCol=out, handleInvalid="keep")
    return va.transform(tmp).drop(*names)


def normalised(prefix: str) -> Column:
    s = [F.col(f"{prefix}{k}") for k in range(K)]
    total = s[0] + s[1] + s[2]
    return F.array(*[F.when(total > 0, x / total).otherwise(F.lit(0.0)) for x in s])


def roll_out(
    score: Callable[[DataFrame, Column, str], DataFrame],
    df: DataFrame,
    h: int,
    state_col: str = "state_code",
    renormalise: bool = True,
) -> DataFrame:
    """Distribution of the state ``h`` steps ahead under any next-state model.

    ``score(df, state, prefix)`` adds columns ``{prefix}0`` to ``{prefix}2``: how likely each next state is for
    the row if its state were ``state``. Starts one-hot at the row's state and applies p <- p M(x) ``h`` times,
    features fixed; row k of M(x) is the model's output with the state forced to k. Renormalised
    once at the end unless ``renormalise`` is off.
    """
    out = df
    for k in range(K):
        out = score(out, F.lit(k), f"_m{k}_")
    # Every step is a projection of plain columns: nested in one expression, the matrix would be worked out again for each use.
    out = out.withColumns({f"_m{k}": normalised(f"_m{k}_") for k in range(K)})
    out = out.withColumns({f"_p{k}": c for k, c in enumerate(S.one_hot(F.col(state_col)))})
    for _ in range(h):
        out = out.withColumns({f"_p{j}": sum((F.col(f"_p{i}") * F.col(f"_m{i}")[j] for i in range(K)), F.lit(0.0)) for j in range(K)})
    p = [F.col(f"_p{k}") for k in range(K)]
    if renormalise:
        out = out.withColumn("_total", sum(p, F.lit(0.0)))
        out = out.withColumns({f"_p{k}": F.when(F.col("_total") > 0, p[k] / F.col("_total")).otherwise(p[k]) for k in range(K)})
    scores = [f"_m{k}_{j}" for k in range(K) for j in range(K)]
    return out.select("*", *[c.alias(f"p_{s}") for c, s in zip(p, STATES)], S.argmax3(*p).alias("predicted_code")).drop(
        "_total", *[f"{c}{k}" for c in ("_m", "_p") for k in range(K)], *scores
    )


class NextStateModel:
    """Base of all next-state models; a new kind of model defines ``raw_scores`` alone."""

    def raw_scores(self, df: DataFrame, state: Column, prefix: str) -> DataFrame:
        """``df`` with columns ``{prefix}0`` to ``{prefix}2``, each next state's score for rows in ``state``."""
        raise NotImplementedError

    def next_state(self, df: DataFrame, state_col: str = "state_code") -> DataFrame:
        """One-step probabilities p_active, p_dormant, p_inactive and predicted_code."""
        scored = self.raw_scores(df, F.col(state_col), "_s")
        return (
            scored.withColumn("_p", normalised("_s"))
            .select("*", *S.prob_columns(F.col("_p")), S.argmax_array(F.col("_p")).alias("predicted_code"))
            .drop("_p", *[f"_s{k}" for k in range(K)])
        )

    def horizon(self, df: DataFrame, h: int, state_col: str = "state_code", renormalise: bool = True) -> DataFrame:
        """Distribution ``h`` steps ahead (see :func:`roll_out`)."""
        return roll_out(self.raw_scores, df, h, state_col, renormalise)


class LogisticTransitions(NextStateModel):
    """Multinomial logistic regression of the next state; scored as plain column arithmetic."""

    def __init__(self, features: tuple[str, ...], weights: dict[int, list[float]]):
        """``weights`` has, for each next state that occurred, the intercept and the weights of state and features."""
        self.features = tuple(features)
        self.weights = weights

    def raw_scores(self, df: DataFrame, state: Column, prefix: str) -> DataFrame:
        inputs = [F.lit(1.0), state.cast("double"), *(F.col(f).cast("double") for f in self.features)]
        logits = {k: sum(F.lit(w) * x for w, x in zip(ws, inputs)) for k, ws in self.weights.items()}
        # The largest is taken off first, so that no exponential overflows.
        top = F.greatest(*logits.values()) if len(logits) > 1 else next(iter(logits.values()))
        return df.withColumns({f"{prefix}{k}": F.exp(logits[k] - top) if k in logits else F.lit(0.0) for k in range(K)})


def fit_logistic_transitions(
    train: DataFrame,
    features: tuple[str, ...],
    class_weights: list[float],
    label: str = "next_state_code",
    state_col: str = "state_code",
    max_iter: int = 200,
    ridge: float = 1e-4,
) -> LogisticTransitions:
    """Fit on train rows weighted by ``class_weights`` of their label; 0 marks a state that is no label.

    ``ridge`` keeps weights finite where an input tells a next state apart without fail.
    """
    labels = [k for k in range(K) if class_weights[k] > 0]
    if not labels:
        raise ValueError("no train rows to fit the transition model on")
    if len(labels) == 1:
        return LogisticTransitions(features, {labels[0]: [0.0] * (len(features) + 2)})
    dense = F.array(*[F.lit(float(labels.index(k)) if k in labels else None).cast("double") for k in range(K)])
    weight = F.array(*[F.lit(float(w)) for w in class_weights])
    data = assemble(train, [F.col(state_col), *[F.col(f) for f in features]], "_x").select(
        "_x", F.element_at(dense, F.col(label) + 1).alias("_y"), F.element_at(weight, F.col(label) + 1).alias("_w")
    )
    estimator = LogisticRegression(
        featuresCol="_x", labelCol="_y", weightCol="_w", maxIter=max_iter, family="multinomial", regParam=ridge
    )
    model = estimator.fit(data)
    rows = zip(model.interceptVector.toArray().tolist(), model.coefficientMatrix.toArray().tolist())
    return LogisticTransitions(features, {k: [b, *w] for k, (b, w) in zip(labels, rows)})
