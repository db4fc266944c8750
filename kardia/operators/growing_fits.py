"""One logistic regression per point in time, each on all rows before it, fitted together.

Every pass over the table adds up loss, gradient and Hessian of all models at once, each at
its own weights, so many models cost about as many passes as one.  Each model z-scores the
numbers with the statistics of its own rows.  The table holds numbers on a fixed scale; as
z-scoring is linear, a model's sums follow from sums over those.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.operators.glm import _total, batch_sums
from kardia.session import ship_package


@dataclass
class _Fit:
    """A Newton iteration for one model, with weights for its own z-scores, intercept last."""

    to_scores: np.ndarray  # turns (fixed-scale features, 1) into (z-scored features, 1)
    c: float
    weights: np.ndarray = field(init=False)
    trial: np.ndarray = field(init=False)
    value: float = np.inf
    slope: float = 0.0
    size: float = 1.0
    done: bool = False

    def __post_init__(self):
        self.weights = np.zeros(len(self.to_scores))
        self.trial = self.weights

    def fixed_scale(self, weights: np.ndarray) -> np.ndarray:
        return self.to_scores.T @ weights

    def take(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Use the sums at ``trial``: keep it and step on, or try a shorter step."""
        value = self.c * loss + 0.5 * self.trial[:-1] @ self.trial[:-1]
        if np.isfinite(self.value) and not value <= self.value + 1e-4 * self.size * self.slope + 1e-12 * abs(self.value):
            self.size /= 2
            self.done = self.size < 1e-10
            self.trial = self.weights + self.size * self.step
            return
        moved = np.abs(self.trial - self.weights).max()
        better = self.value - value
        self.done = np.isfinite(self.value) and moved < 1e-9 and better <= 1e-12 * max(1.0, abs(value))
        self.weights, self.value = self.trial, value
        penalised = np.append(np.ones(len(self.weights) - 1), 0)
        g = self.c * self.to_scores @ gradient + penalised * self.weights
        h = self.c * self.to_scores @ hessian @ self.to_scores.T + np.diag(penalised + 1e-10)
        self.step = -np.linalg.solve(h, g)
        self.slope, self.size = float(g @ self.step), 1.0
        self.trial = self.weights + self.step


def earlier_statistics(df: DataFrame, order: str, numbers: int) -> dict[int, tuple[np.ndarray, np.ndarray, int, int]]:
    """For each value of ``order`` after the first: mean and population deviation (1 if 0) of the
    first ``numbers`` features over all rows with a lower value, their count and their positives."""
    x = [F.col("features")[i] for i in range(numbers)]
    parts = df.groupBy(order).agg(
        F.count("*").alias("n"), F.sum("label").alias("ones"), F.array(*map(F.avg, x)).alias("mean"), F.array(*map(F.var_pop, x)).alias("var")
    ).orderBy(order).collect()
    found, n, ones, mean, spread = {}, 0, 0, np.zeros(numbers), np.zeros(numbers)
    for r in parts:
        if n:
            deviation = np.sqrt(spread / n)
            found[r[order]] = mean.copy(), np.where(deviation > 1e-12, deviation, 1.0), n, ones
        m, v = np.array(r["mean"]), np.array(r["var"])
        spread = spread + v * r["n"] + (m - mean) ** 2 * n * r["n"] / (n + r["n"])
        mean = mean + (m - mean) * r["n"] / (n + r["n"])
        n, ones = n + r["n"], ones + int(r["ones"])
    return found


def fit_growing(df: DataFrame, order: str, numbers: int, c: float = 1.0, passes: int = 100) -> dict[int, np.ndarray | None]:
    """The weights of an L2-penalised logistic regression on all rows before each value of ``order``.

    ``df`` (cached or checkpointed) has ``features``, of which the first ``numbers`` are to be
    z-scored, ``label`` and the integer ``order``.  The weights apply to ``features`` as they
    are, intercept last; None where all earlier rows have one label.
    """
    ship_package(df.sparkSession)
    stats = earlier_statistics(df, order, numbers)
    d = len(df.first()["features"]) if stats else 0
    fits: dict[int, _Fit] = {}
    for at, (mean, deviation, n, ones) in stats.items():
        if 0 < ones < n:
            matrix = np.eye(d + 1)
            matrix[range(numbers), range(numbers)] = 1 / deviation
            matrix[:numbers, d] = -mean / deviation
            fits[at] = _Fit(matrix, c)
    width = 1 + (d + 1) + (d + 1) ** 2
    for _ in range(passes):
        active = {at: fit.fixed_scale(fit.trial) for at, fit in fits.items() if not fit.done}
        if not active:
            break

        def sums(batches, active=active):
            total = np.zeros((len(active), width))
            for pdf in batches:
                if not len(pdf):
                    continue
                X, y, when = np.stack(pdf["features"].to_numpy()).astype(float), pdf["label"].to_numpy(float), pdf[order].to_numpy()
                for i, (at, weights) in enumerate(active.items()):
                    rows = when < at
                    if rows.any():
                        loss, gradient, hessian = batch_sums(X[rows], y[rows], weights[:-1], weights[-1])
                        total[i] += np.concatenate([[loss], gradient, hessian.ravel()])
            yield pd.DataFrame({"v": [total.ravel().tolist()]})

        parts = df.select("features", "label", order).mapInPandas(sums, "v array<double>")
        for fit, row in zip([fits[at] for at in active], _total(parts, len(active) * width).reshape(len(active), width), strict=True):
            fit.take(row[0], row[1 : d + 2], row[d + 2 :].reshape(d + 1, d + 1))
    return {at: fits[at].fixed_scale(fits[at].weights) if at in fits else None for at in stats}
