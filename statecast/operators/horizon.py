"""Pairing a panel row with the same customer's row h periods later.

The partner is found by calendar, not by row position: the row whose period index is
exactly h larger. That is a value-range window frame ``rangeBetween(h, h)`` over the
period index within the customer's partition, so pairing reuses the panel's
per-customer partitioning and sort instead of a self-join that would shuffle the
panel twice. A period missing from the panel simply has no partner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statecast.functions import periods as P


def with_partner(panel: DataFrame, freq: str, h: int, fields: dict[str, str], anchor: dt.date | None = None) -> DataFrame:
    """Attach ``target_period`` and, from the row exactly ``h`` periods later in the same
    split, the given fields (name -> source column); null when there is no such row."""
    a = F.lit(anchor).cast("date") if anchor is not None else None
    idx = P.period_index(F.col("period_start"), freq, a)
    w = Window.partitionBy("entity_id").orderBy("_idx").rangeBetween(h, h)
    partner = F.first(F.struct(F.col("is_train").alias("_split"), *[F.col(src).alias(name) for name, src in fields.items()])).over(w)
    out = (
        panel.withColumn("_idx", idx)
        .withColumn("_partner", partner)
        .withColumn("_partner", F.when(F.col("_partner._split") == F.col("is_train"), F.col("_partner")))
        .withColumn("target_period", P.shift_periods(F.col("period_start"), h, freq))
    )
    for name in fields:
        out = out.withColumn(name, F.col(f"_partner.{name}"))
    return out.withColumn("has_partner", F.col("_partner").isNotNull()).drop("_idx", "_partner")


def align_horizon(panel: DataFrame, freq: str, h: int, anchor: dt.date | None = None) -> DataFrame:
    """Rows that have a same-split partner h periods later, with the partner's state
    code and value as ``actual_code`` and ``actual_value``."""
    paired = with_partner(panel, freq, h, {"actual_code": "state_code", "actual_value": "value"}, anchor)
    return paired.filter(F.col("has_partner")).drop("has_partner")
