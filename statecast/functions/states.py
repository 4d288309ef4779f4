"""Engagement-state expressions: labelling, codes, argmax and one-hot vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statecast.settings import K, STATE_CODES, STATES


def label_state(quantity: Column, recency: Column, dormancy: int) -> Column:
    """``active`` when units were bought in the period; ``inactive`` when the last purchase
    was 1 to ``dormancy`` periods ago; otherwise ``dormant`` (lapsed, or not yet acquired)."""
    return (
        F.when(quantity > 0, F.lit("active"))
        .when(recency.between(1, dormancy), F.lit("inactive"))
        .otherwise(F.lit("dormant"))
    )


def state_code(state: Column) -> Column:
    """Fixed code of a state name (active 0, dormant 1, inactive 2); null for other text."""
    expr = F.when(state == STATES[0], F.lit(STATE_CODES[STATES[0]]))
    for s in STATES[1:]:
        expr = expr.when(state == s, F.lit(STATE_CODES[s]))
    return expr


def state_name(code: Column) -> Column:
    expr = F.when(code == 0, F.lit(STATES[0]))
    for c, s in enumerate(STATES[1:], start=1):
        expr = expr.when(code == c, F.lit(s))
    return expr


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Code of the largest of three probabilities; ties go to the lowest code."""
    return F.when((p0 >= p1) & (p0 >= p2), F.lit(0)).when(p1 >= p2, F.lit(1)).otherwise(F.lit(2))


def argmax_array(p: Column) -> Column:
    """Code of the largest entry of a K-array; ties go to the lowest code."""
    return argmax3(p[0], p[1], p[2])


def one_hot(code: Column) -> list[Column]:
    """K double columns, 1.0 at ``code`` and 0.0 elsewhere."""
    return [F.when(code == k, F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(K)]


def prob_columns(p: Column) -> list[Column]:
    """Split a K-array of probabilities into p_active, p_dormant, p_inactive."""
    return [p[k].alias(f"p_{s}") for k, s in enumerate(STATES)]


def prob_array() -> Column:
    return F.array(*[F.col(f"p_{s}") for s in STATES])


def pick(values: Column, code: Column) -> Column:
    """Entry ``code`` of a K-array (0-based)."""
    return F.element_at(values, code + 1)
