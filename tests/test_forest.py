"""Forests against a plain recursive tree, and what limits do to them."""

import numpy as np

from kardia.operators.forest import fit_forest, grow_forest, load_forest, score_forest


def made_up(n=300, seed=0):
    draw = np.random.default_rng(seed)
    X = np.column_stack([draw.normal(size=n).round(1), draw.integers(2, size=n), draw.integers(9, size=n), draw.integers(2, size=n)]).astype(float)
    y = ((X[:, 0] + X[:, 1] + 0.2 * X[:, 2] + draw.normal(size=n) * 0.5) > 1.3).astype(float)
    return X, y


def gini(y):
    return len(y) * (1 - y.mean() ** 2 - (1 - y.mean()) ** 2)


def plain_impurity(X, y, min_leaf, depth=0):
    """Summed impurity, level by level, when every node takes its best split."""
    found = {depth: gini(y)}
    if y.min() == y.max():
        return found
    best = None
    for j in range(X.shape[1]):
        for at in np.unique(X[:, j])[:-1]:
            left = X[:, j] <= at
            if min(left.sum(), (~left).sum()) >= min_leaf:
                cost = gini(y[left]) + gini(y[~left])
                best = cost if best is None else min(best, cost)
    if best is not None:
        found[depth + 1] = best
    return found


def test_root_split_is_the_best():
    X, y = made_up()
    for leaf in (1, 40):
        f = grow_forest(X, y, range(1), max_features=4, min_samples_leaf=leaf, bootstrap=False)
        left = X[:, f.column[0]] <= f.threshold[0]
        assert abs(gini(y[left]) + gini(y[~left]) - plain_impurity(X, y, leaf)[1]) < 1e-9
        assert f.rows[f.column < 0].min() >= leaf


def test_full_tree_fits_its_rows_and_limits_are_parts_of_it():
    X, y = made_up()
    f = grow_forest(X, y, range(30), max_features=2)
    whole = f.shares(X)
    assert grow_forest(X, y, range(5, 9), max_features=2).shares(X).tolist() == whole[5:9].tolist()
    one = grow_forest(X, y, range(1), max_features=4, bootstrap=False)
    same = {}
    for x, label in zip(map(tuple, X), y, strict=True):
        same.setdefault(x, []).append(label)
    assert np.allclose(one.shares(X)[0], [np.mean(same[tuple(x)]) for x in X])
    assert len(np.unique(one.shares(X, max_depth=2)[0])) <= 4
    assert np.allclose(one.shares(X, max_depth=0), y.mean())
    assert one.shares(X, min_samples_split=len(X) + 1).std() < 1e-12


def test_fit_in_tasks(spark, tmp_path):
    X, y = made_up(500)
    data = spark.createDataFrame([(x.tolist(), int(v)) for x, v in zip(X, y, strict=True)], "features array<double>, label int")
    fit_forest(data, 25, 2).write.parquet(str(tmp_path / "forest"))
    forest = load_forest(spark.read.parquet(str(tmp_path / "forest")))
    again = load_forest(fit_forest(data.repartition(7), 25, 2))
    assert len(forest.roots) == 25 and np.array_equal(forest.shares(X), again.shares(X))
    new, label = made_up(2000, seed=1)
    asked = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(new)], "i int, features array<double>")
    scores = np.array([r.score for r in score_forest(asked, forest).orderBy("i").collect()])
    assert np.allclose(scores, forest.shares(new).mean(axis=0)) and ((scores > 0.5) == label).mean() > 0.8
