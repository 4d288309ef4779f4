"""Matching returned goods to the purchases that they cancel.

A customer's units of one item form a pile: purchases put units on top, and a return takes them off from the top.
A purchase has lost what later dips of the pile's height have taken from its own layer, so window
sums and minima over the customer's lines of an item are enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Order in which purchases of the same time are put on the pile; the last one is the first to be cancelled.
TIE_ORDER = ("invoice_id", "price", "quantity", "description", "country")


def match_returns(
    purchases: DataFrame, returns: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """``purchases`` with the units ``returned`` of each, and ``returns`` with the units ``unmatched``.

    Both have the line columns; purchases have a quantity above 0, returns one below. A return cancels units of the same
    customer and item bought at or before its time, the latest first. Units that find no purchase cancel nothing.
    ``store`` writes the matched lines and reads them back, so that they are shuffled once for both results.
    """
    both = purchases.withColumn("_is_return", F.lit(False)).unionByName(
        returns.withColumn("_is_return", F.lit(True)), allowMissingColumns=True
    )
    # All windows name plain columns, so they share one exchange.
    pile = Window.partitionBy("entity_id", "item_id")
    w = pile.orderBy("event_ts", "_is_return", *(F.col(c).asc_nulls_first() for c in TIE_ORDER))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)

    # The height never falls below 0: what would take it there has found no purchase.
    piled = both.withColumns({"_total": F.sum("quantity").over(so_far), "_place": F.row_number().over(w)})
    piled = piled.withColumn("_height", F.col("_total") - F.least(F.min("_total").over(so_far), F.lit(0.0)))
    piled = piled.withColumn("_before", F.coalesce(F.lag("_height").over(w), F.lit(0.0))).drop("_total")
    # Read backwards, the lowest later height is a running minimum.
    later = pile.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.least(F.min("_height").over(later), F.col("_height"))
    piled = piled.withColumn("_left", F.greatest("_before", lowest)).drop("_place")
    matched = piled.select(
        *both.columns,
        F.when(~F.col("_is_return"), F.col("_height") - F.col("_left")).alias("returned"),
        F.when(F.col("_is_return"), -F.col("quantity") - (F.col("_before") - F.col("_height"))).alias("unmatched"),
    )
    if store is not None:
        matched = store(matched)
    kept = matched.filter(~F.col("_is_return")).select(*purchases.columns, "returned")
    return kept, matched.filter("_is_return and unmatched > 0").select(*returns.columns, "unmatched")
