"""Random forests on a training sample of bounded size, grown in Spark tasks.

All trees of a task grow together, one level at a time, so NumPy works on long arrays.
Every random choice depends on the seed, the tree and the path to the node, and not on what
was grown before.  A forest with a depth limit, a larger least split or fewer trees is
therefore part of the full one, and ``shares`` reads its answers from there: a search over
such settings needs no forests of its own.

As usual for such forests, splits minimise Gini impurity, a node tries ``max_features``
columns (more only if all of those are constant), sizes of nodes and leaves count different
rows, and the probability is the mean of the leaves' shares of class 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.session import ship_package

# Trees grown together by one task of a fit.
TREES_PER_TASK = 10
FOREST_SCHEMA = "tree int, node int, column_no int, threshold double, next int, share double, rows int, depth int"


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees; a row goes from a node to ``next`` or, above the threshold, ``next + 1``."""

    roots: np.ndarray
    column: np.ndarray  # -1 at a leaf
    threshold: np.ndarray
    next: np.ndarray
    share: np.ndarray
    rows: np.ndarray
    depth: np.ndarray

    def compact(self) -> Forest:
        """The same forest in about a third of the memory; shares keep seven digits."""
        return Forest(
            self.roots, self.column.astype(np.int32), self.threshold, self.next.astype(np.int32), self.share.astype(np.float32),
            self.rows.astype(np.int32), self.depth.astype(np.int16),
        )

    def shares(self, X: np.ndarray, max_depth: int | None = None, min_samples_split: int = 2) -> np.ndarray:
        """The share of class 1 by (tree, row) where the trees stop at the given limits."""
        node = np.repeat(self.roots[:, None], len(X), axis=1).reshape(-1)
        row = np.tile(np.arange(len(X)), len(self.roots))
        moving = np.arange(len(node))
        cells, width = np.ascontiguousarray(X).reshape(-1), X.shape[1]
        while len(moving):
            at = node[moving]
            column = self.column[at]
            on = column >= 0
            if min_samples_split > 2:  # no node with fewer rows was split
                on &= self.rows[at] >= min_samples_split
            if max_depth is not None:
                on &= self.depth[at] < max_depth
            moving, at, column = moving[on], at[on], column[on]
            node[moving] = self.next[at] + (cells[row[moving] * width + column] > self.threshold[at])
        return self.share[node].reshape(len(self.roots), len(X))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _purity(weight, ones):
    """Weight times (1 - Gini impurity), the larger the better."""
    return (ones**2 + (weight - ones) ** 2) / np.maximum(weight, 1e-300)


class _Level:
    """The rows of all nodes to split at one level, and the best split of each column."""

    def __init__(self, slot, weight, ones, count, min_leaf):
        self.slot, self.weight, self.ones, self.min_leaf = slot, weight, ones, min_leaf
        self.starts = np.searchsorted(slot, np.arange(len(count)))
        self.count = count
        self.total, self.total_ones = np.add.reduceat(weight, self.starts), np.add.reduceat(ones, self.starts)

    def gain(self, above, above_ones, above_rows, of=None):
        """Purity after splitting off the rows ``above``; minus infinity if a side is too small."""
        pick = (lambda x: x) if of is None else (lambda x: x[of])
        count, total, ones = pick(self.count), pick(self.total), pick(self.total_ones)
        if np.ndim(above) > np.ndim(count):
            count, total, ones = count[:, None], total[:, None], ones[:, None]
        fits = (above_rows >= self.min_leaf) & (count - above_rows >= self.min_leaf)
        return np.where(fits, _purity(above, above_ones) + _purity(total - above, ones - above_ones), -np.inf)

    def flags(self, x: np.ndarray):
        """Gain by (node, column) of columns with two values, and whether the column varies in the node."""
        sums = [np.add.reduceat(x * part[:, None], self.starts) for part in (self.weight, self.ones)]
        rows = np.add.reduceat(x, self.starts, dtype=np.float64)
        return self.gain(*sums, rows), (rows > 0) & (rows < self.count[:, None])

    def numbers(self, codes: np.ndarray):
        """Gain by node of a column of ordered codes, the last code below the split, the next one, and if it varies."""
        order = np.argsort(self.slot * (int(codes.max()) + 1) + codes, kind="stable")
        slot, code = self.slot, codes[order]
        seen = [np.cumsum(part[order]) for part in (self.weight, self.ones)]
        seen = [s - np.concatenate([[0], s])[self.starts][slot] for s in seen]
        rows = np.arange(len(slot)) - self.starts[slot] + 1
        edge = np.append((slot[1:] == slot[:-1]) & (code[1:] != code[:-1]), False)
        gain = np.where(edge, self.gain(*seen, rows, of=slot), -np.inf)
        best = np.maximum.reduceat(gain, self.starts)
        hits = np.flatnonzero(gain == best[slot])
        first = hits[np.unique(slot[hits], return_index=True)[1]]
        return best, code[first], code[np.minimum(first + 1, len(code) - 1)], np.logical_or.reduceat(edge, self.starts)


def grow_forest(X: np.ndarray, y: np.ndarray, trees: range, max_features: int, min_samples_leaf: int = 1, bootstrap: bool = True, seed: int = 42) -> Forest:
    """The trees with the given numbers, without a limit of depth."""
    n, d = X.shape
    values, codes = zip(*(np.unique(X[:, j], return_inverse=True) for j in range(d)), strict=True)
    flags = np.array([j for j in range(d) if len(values[j]) == 2], int)
    numbers = [j for j in range(d) if len(values[j]) > 2]
    on = np.stack([codes[j] for j in flags], axis=1).astype(np.float32) if len(flags) else np.zeros((n, 0), np.float32)
    times = [np.bincount(np.random.default_rng([seed, t]).integers(n, size=n), minlength=n) if bootstrap else np.ones(n, int) for t in trees]
    slot, row = np.nonzero(np.stack(times))
    weight = np.concatenate([t[t > 0] for t in times]).astype(float)
    ones = weight * y[row]
    key = _mix(np.array([seed], np.uint64) * np.uint64(1_000_003) + np.array(list(trees), np.uint64) + np.uint64(1))
    columns = _mix(np.arange(1, d + 1, dtype=np.uint64))
    levels, made, depth = [], 0, 0
    while len(key):
        starts = np.searchsorted(slot, np.arange(len(key)))
        total, total_ones = np.add.reduceat(weight, starts), np.add.reduceat(ones, starts)
        count = np.diff(np.append(starts, len(slot)))
        share = total_ones / total
        column, threshold = np.full(len(key), -1), np.zeros(len(key))
        open_ = np.flatnonzero((share > 0) & (share < 1) & (count >= 2 * min_samples_leaf))
        if len(open_):
            new = np.full(len(key), -1)
            new[open_] = np.arange(len(open_))
            stay = new[slot] >= 0
            slot, row, weight, ones = new[slot[stay]], row[stay], weight[stay], ones[stay]
            level = _Level(slot, weight, ones, count[open_], min_samples_leaf)
            gain, varies = np.full((len(open_), d), -np.inf), np.zeros((len(open_), d), bool)
            cut = np.zeros((len(open_), d))
            if len(flags):
                gain[:, flags], varies[:, flags] = level.flags(on[row])
                cut[:, flags] = [values[j].mean() for j in flags]
            for j in numbers:
                gain[:, j], below, above, varies[:, j] = level.numbers(codes[j][row])
                cut[:, j] = (values[j][below] + values[j][above]) / 2
            draw = _mix(key[open_][:, None] ^ columns)
            tried = draw <= np.partition(draw, max_features - 1, axis=1)[:, max_features - 1 : max_features]
            stuck = ~(tried & varies).any(axis=1)
            later = np.where(varies, draw, np.uint64(0xFFFFFFFFFFFFFFFF))
            tried[stuck] = later[stuck] == later[stuck].min(axis=1, keepdims=True)
            gain[~(tried & varies)] = -np.inf
            best = gain.max(axis=1)
            equal = gain >= (best - 1e-9 * np.abs(np.where(np.isfinite(best), best, 0)))[:, None]
            choice = np.where(equal, draw, np.uint64(0xFFFFFFFFFFFFFFFF)).argmin(axis=1)
            split = np.isfinite(best)
            column[open_[split]] = choice[split]
            threshold[open_[split]] = cut[np.arange(len(open_)), choice][split]
        parents = np.flatnonzero(column >= 0)
        following = np.zeros(len(key), int)
        following[parents] = made + len(key) + 2 * np.arange(len(parents))
        levels.append((column, threshold, following, share, count, np.full(len(key), depth)))
        made, depth = made + len(key), depth + 1
        if not len(parents):
            break
        place = np.full(len(open_), -1)
        place[np.flatnonzero(split)] = np.arange(len(parents))
        stay = place[slot] >= 0
        slot, row, weight, ones = place[slot[stay]], row[stay], weight[stay], ones[stay]
        side = X[row, column[parents][slot]] > threshold[parents][slot]
        slot = 2 * slot + side
        order = np.argsort(slot, kind="stable")
        slot, row, weight, ones = slot[order], row[order], weight[order], ones[order]
        key = _mix(np.repeat(key[parents], 2) * np.uint64(2) + np.tile(np.array([0, 1], np.uint64), len(parents)) + np.uint64(1))
    return Forest(np.arange(len(trees)), *(np.concatenate(x) for x in zip(*levels, strict=True)))


def fit_forest(sample: DataFrame, trees: int, max_features: int, min_samples_leaf: int = 1, bootstrap: bool = True, seed: int = 42) -> DataFrame:
    """The nodes of a forest on ``sample`` (features, label), a few trees per task.

    Returns FOREST_SCHEMA, which can be saved as a table; ``load_forest`` reads it back.
    """
    ship_package(sample.sparkSession)
    groups = -(-trees // TREES_PER_TASK)
    copies = sample.select("features", "label", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in any order, and trees must not depend on it.
        X, y = np.stack(pdf["features"].to_numpy()).astype(float), pdf["label"].to_numpy(float)
        order = np.lexsort((*X.T, y))
        first = int(pdf["part"].iloc[0]) * TREES_PER_TASK
        f = grow_forest(X[order], y[order], range(first, min(trees, first + TREES_PER_TASK)), max_features, min_samples_leaf, bootstrap, seed)
        return pd.DataFrame({
            "tree": first, "node": np.arange(len(f.column)), "column_no": f.column, "threshold": f.threshold, "next": f.next,
            "share": f.share, "rows": f.rows, "depth": f.depth,
        })

    return copies.repartition(groups, "part").groupBy("part").applyInPandas(grow, FOREST_SCHEMA)


def load_forest(nodes: DataFrame) -> Forest:
    """The forest of a table from ``fit_forest``: at most two nodes per tree and row of the training sample."""
    pdf = nodes.toPandas().sort_values(["tree", "node"])
    start = pdf.groupby("tree")["node"].transform("size").groupby(pdf["tree"]).first().cumsum().shift(fill_value=0)
    base = pdf["tree"].map(start).to_numpy()
    depth = pdf["depth"].to_numpy()
    return Forest(
        np.flatnonzero(depth == 0), pdf["column_no"].to_numpy(), pdf["threshold"].to_numpy(), pdf["next"].to_numpy() + base,
        pdf["share"].to_numpy(), pdf["rows"].to_numpy(), depth,
    )


def score_forest(df: DataFrame, forest: Forest, max_depth: int | None = None, min_samples_split: int = 2, features: str = "features") -> DataFrame:
    """``df`` with ``score``, the mean share of class 1 over the trees."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        X, parts = np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, 1)), []
        for start in range(0, len(X), 2000):
            parts.append(shared.value.shares(X[start : start + 2000], max_depth, min_samples_split).mean(axis=0))
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn("score", score(features))
