"""Keep a caller's columns apart from those that an operator makes for itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but the ``needed`` ones under neutral names, and a function that names them back.

    No column that an operator adds can then overwrite one of the caller's. Naming back leaves added columns as
    they are, so the caller chooses what to select.
    """
    neutral = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in needed}
    back = {new: old for old, new in neutral.items()}
    # All names change at once, so one may also be another's neutral name.
    plain = docs.toDF(*[neutral.get(c, c) for c in docs.columns])
    return plain, lambda out: out.toDF(*[back.get(c, c) for c in out.columns])
