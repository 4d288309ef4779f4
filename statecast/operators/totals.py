"""The distribution of a total over many customers who each draw a value at random.

Values are counted on a fixed grid, so that the size of the work depends on the grid alone; the
distribution of their sum follows from a Fourier transform of the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statecast.settings import K

#: Cells of the grid, and standard deviations of the total that it spans.
CELLS, SPAN = 1 << 16, 40.0

#: Customers up to which the grid's own rounding is too small to matter.
FEW = 10_000


@dataclass
class StateValues:
    """Mean and mean square of the values of each state, and how to count them on a grid."""

    rows: DataFrame
    mean: np.ndarray
    square: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, value_col: str = "value") -> StateValues:
        """``rows`` have ``state_code`` and the value; a state without rows has the value 0."""
        rows = rows.select("state_code", F.col(value_col).cast("double").alias("value"))
        per_state = lambda x: [F.coalesce(F.avg(F.when(F.col("state_code") == k, x)), F.lit(0.0)) for k in range(K)]
        found = rows.agg(*per_state(F.col("value")), *per_state(F.col("value") ** 2)).first()
        return cls(rows, np.array(found[:K]), np.array(found[K:]))

    def shares(self, width: float) -> np.ndarray:
        """For each state the share of its values in each cell of a grid; the grid is a ring."""
        cell = F.pmod(F.round(F.col("value") / F.lit(width)), F.lit(float(CELLS))).cast("int")
        shares = np.zeros((K, CELLS))
        # At most K times CELLS rows, whatever the size of the table.
        for row in self.rows.groupBy("state_code", cell.alias("cell")).count().collect():
            shares[row["state_code"], row["cell"]] += row["count"]
        total = shares.sum(axis=1, keepdims=True)
        shares[total[:, 0] == 0, 0] = 1.0
        return shares / np.where(total == 0, 1.0, total)


def total_quantiles(values: StateValues, customers: np.ndarray, chances: np.ndarray, levels: tuple[float, ...]) -> tuple[float, list[float]]:
    """Mean and quantiles of the sum over all customers.

    ``customers`` has their number in each state, and row i of ``chances`` the chance of each state from which a
    customer now in state i then draws one of that state's values.
    """
    means, squares = chances @ values.mean, chances @ values.square
    mean = float(customers @ means)
    deviation = float(np.sqrt(max(0.0, customers @ (squares - means**2))))
    if deviation == 0:
        return mean, [mean] * len(levels)
    width = SPAN * deviation / CELLS
    transforms = np.fft.rfft(chances @ values.shares(width), axis=1)
    spectrum = np.prod(transforms ** customers[:, None], axis=0)
    density = np.maximum(np.fft.irfft(spectrum, CELLS), 0.0)
    # Unroll the ring so that the mean lies in its middle.
    first = int(np.floor(mean / width)) - CELLS // 2
    cells = first + np.arange(CELLS)
    density = density[cells % CELLS] / density.sum()
    reached = np.cumsum(density)
    found = np.array([cells[min(int(np.searchsorted(reached, q)), CELLS - 1)] for q in levels]) * width
    if customers.sum() > FEW:
        # Rounding every draw to the grid adds to the spread; with many customers that is taken out again.
        on_grid = cells * width
        middle = density @ on_grid
        found = mean + (found - middle) * deviation / np.sqrt(density @ (on_grid - middle) ** 2)
    return mean, found.tolist()
