"""Gradient boosting on two binned features, from sums that Spark gathers once.

A regression tree over binned features asks only how many rows lie in each cell
of the grid of bins and what their targets add up to. One grouped aggregate
yields these sums, whatever the number of rows, and they fit any task: so many
boosting runs with different parameters can share them, a tree takes
milliseconds, and the error on validation rows is exact without another scan.
Rows are dealt into parts, and a tree that samples rows uses some of the parts.

The fitted model is a table too: the prediction for each cell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CellSums:
    """Row counts and target sums by part, row bin and column bin, and the sum of squared targets."""

    n: np.ndarray
    total: np.ndarray
    squares: float

    def rmse(self, surface: np.ndarray) -> float:
        """Root mean squared error of a prediction for each cell, over all rows."""
        n, total = self.n.sum(0), self.total.sum(0)
        return float(np.sqrt(max(0.0, self.squares - 2 * (surface * total).sum() + (surface**2 * n).sum()) / n.sum()))


def cell_sums(rows: DataFrame, row_bin: Column, column_bin: Column, target: str, shape: tuple[int, int],
              part: Column | None = None, parts: int = 1) -> CellSums:
    """Sums of ``target`` by cell. Bins count from 0 and must lie within ``shape``, parts within ``parts``."""
    y = F.col(target)
    cells = rows.groupBy((part if part is not None else F.lit(0)).alias("p"), row_bin.alias("r"), column_bin.alias("c")).agg(
        F.count(y).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q")).toPandas().dropna()
    n, total = np.zeros((parts, *shape)), np.zeros((parts, *shape))
    at = tuple(cells[k].to_numpy(int) for k in "prc")
    n[at], total[at] = cells["n"], cells["s"]
    return CellSums(n, total, float(cells["q"].sum()))


def fit_tree(n: np.ndarray, total: np.ndarray, depth: int, least_rows: float) -> np.ndarray:
    """Means of the leaves of one least-squares tree, by cell.

    A node is a rectangle of cells. It is cut between two rows or two columns
    where that lowers the squared error most, and both sides keep ``least_rows``.
    """
    counts, sums = (np.pad(a, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for a in (n, total))
    leaves, nodes = np.zeros_like(total), [(0, n.shape[0], 0, n.shape[1], depth)]

    def before_cut(a: np.ndarray, top: int, bottom: int, left: int, right: int) -> tuple[np.ndarray, np.ndarray]:
        by_row = a[top:bottom + 1, right] - a[top:bottom + 1, left]
        by_column = a[bottom, left:right + 1] - a[top, left:right + 1]
        return by_row - by_row[0], by_column - by_column[0]

    while nodes:
        top, bottom, left, right, levels = nodes.pop()
        best, cut = 1e-9, None
        node = top, bottom, left, right
        sides = list(zip(before_cut(counts, *node), before_cut(sums, *node), strict=True))
        rows, value = sides[0][0][-1], sides[0][1][-1]
        for axis, (k, s) in enumerate(sides if levels else []):
            k, s = k[1:-1], s[1:-1]
            good = (k >= least_rows) & (rows - k >= least_rows) & (k > 0) & (k < rows)
            if good.any():
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(good, s**2 / k + (value - s) ** 2 / (rows - k) - value**2 / rows, 0)
                if gain.max() > best:
                    best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
        if cut is None:
            leaves[top:bottom, left:right] = value / rows if rows else 0
        elif cut[0] == 0:
            nodes += [(top, top + cut[1], left, right, levels - 1), (top + cut[1], bottom, left, right, levels - 1)]
        else:
            nodes += [(top, bottom, left, left + cut[1], levels - 1), (top, bottom, left + cut[1], right, levels - 1)]
    return leaves


def boost(train: CellSums, valid: CellSums, rounds: int, depth: int, rate: float, patience: int | None = None,
          least_rows: float = 1.0, row_share: float = 1.0, seed: int = 0) -> tuple[np.ndarray, list[float]]:
    """Predictions by cell after the best round, and the validation RMSE of every round done.

    Each round fits one tree to what the rounds before leave unexplained. When
    ``patience`` rounds in a row bring no new lowest RMSE, no further tree is
    fitted. Without ``patience`` all rounds are done and kept.
    """
    draw = np.random.default_rng(seed)
    surface = np.full(train.n.shape[1:], train.total.sum() / train.n.sum())
    best, errors = surface, []
    for _ in range(rounds):
        some = draw.permutation(len(train.n))[:max(1, round(row_share * len(train.n)))]
        n = train.n[some].sum(0)
        surface = surface + rate * fit_tree(n, train.total[some].sum(0) - n * surface, depth, least_rows)
        errors.append(valid.rmse(surface))
        if patience is None or errors[-1] < min(errors[:-1], default=np.inf):
            best = surface
        elif len(errors) - 1 - int(np.argmin(errors)) >= patience:
            break
    return best, errors
