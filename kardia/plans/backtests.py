"""How well models hold up over time and over random draws."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kardia.functions.hashing import seeded_hash
from kardia.operators import encoding, forest, glm, growing_fits, knn, roc, sampling, svm
from kardia.operators.prefix import running_totals
from kardia.plans.common import catalog, clean, tables
from kardia.plans.grids import GRIDS, NOT_STORED
from kardia.plans.preparation import SEED, encoded_vectors
from kardia.session import cut_lineage, job_dir, ship_package

# So many test rows are scored by all runs in one task.
SCORED_PER_TASK = 50_000


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's respondents scored by logistic regression on all earlier respondents."""
    cat = catalog(spark, data_dir)
    # A scale that does not depend on the rows, so that later rows can't touch earlier months.
    middle = {f.name: (f.min_value + f.max_value) / 2 for f in cat.numeric}
    half = {f.name: (f.max_value - f.min_value) / 2 or 1.0 for f in cat.numeric}
    vectors, _ = encoded_vectors(clean(spark, data_dir, cat), cat, encoding.ScalerStats(middle, half))
    month = F.year("collected_at") * 12 + F.month("collected_at") - 1
    rows = cut_lineage(vectors.select("features", "label", month.alias("month_no")))
    weights = growing_fits.fit_growing(rows, "month_no", len(cat.numeric))
    trained = growing_fits.earlier_statistics(rows, "month_no", len(cat.numeric))
    models = spark.createDataFrame(
        [(at, trained[at][2], None if w is None else np.asarray(w, float).tolist()) for at, w in weights.items()],
        "month_no int, train_rows bigint, weights array<double>",
    )
    # One row per month.
    joined = rows.join(F.broadcast(models), "month_no")
    products = F.zip_with(F.concat("features", F.array(F.lit(1.0))), "weights", lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    scored = joined.select("month_no", "train_rows", "label", margin.alias("margin")).withColumn("score", 1 / (1 + F.exp(-F.col("margin"))))
    wrong = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
    figures = scored.groupBy("month_no").agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("test_rows"), F.sum("label").cast("long").alias("positives"),
        F.avg("score").alias("mean_score"), F.avg(F.when(F.col("margin").isNotNull(), loss)).alias("log_loss"),
    )
    areas = roc.roc_auc(scored.where("score is not null"), ["month_no"])
    return figures.join(areas, "month_no", "left").select(
        F.make_date(F.floor(F.col("month_no") / 12).cast("int"), (F.col("month_no") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "train_rows", "test_rows", "positives", "mean_score", "log_loss", "auc",
    )


def _test_sides(rows: DataFrame, repetitions: int, quotas: dict[int, int], most: int, seed: int) -> DataFrame:
    """``rows`` with a column ``test_<r>`` for each repetition: 1 on its test side, which takes the
    ``quotas`` of rows with the least hashes of a class, else 0."""
    hashes = F.array(*[seeded_hash("split", seed, F.lit(r), "response_id") for r in range(repetitions)])
    hashed = cut_lineage(rows.select("response_id", "label", hashes.alias("hashes")))
    # Only in the range of hashes where a quota ends do ranks matter.
    bits = max(0, min(10, math.ceil(math.log2(most / sampling.ROWS_PER_RANGE))))
    by = ["label", "repetition"]
    each = hashed.select("response_id", "label", F.posexplode("hashes").alias("repetition", "_h"))
    each = each.withColumn("_part", F.shiftright("_h", sampling.HASH_BITS - bits))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = each.groupBy(*by, "_part").count().withColumn("_left", sampling.by_class("label", quotas) - F.coalesce(F.sum("count").over(before), F.lit(0)))
    last = sizes.where("_left > 0 and _left <= count").drop("count")
    place = F.row_number().over(Window.partitionBy(*by).orderBy("_h", "response_id"))
    ends = each.join(F.broadcast(last), [*by, "_part"]).withColumn("_place", place).where("_place = _left").collect()
    tests = [F.lit(False)] * repetitions
    for e in ends:
        h = F.col("hashes")[e["repetition"]]
        within = (h < e["_h"]) | ((h == e["_h"]) & (F.col("response_id") <= e["response_id"]))
        tests[e["repetition"]] |= (F.col("label") == e["label"]) & within
    return hashed.select("response_id", "label", *[t.cast("int").alias(f"test_{r}") for r, t in enumerate(tests)])


def repeated_samples(rows: DataFrame, repetitions: int, n: int = 1000, seed: int = SEED) -> DataFrame:
    """``(repetition, side, label, draw_no, response_id)``: in each repetition a new stratified split,
    ``n`` draws per class from its train side, and every test positive with as many drawn negatives.

    ``rows`` (response_id, label) are hashed and sorted once for all repetitions.
    """
    counts = sampling.class_counts(rows)
    quotas = sampling.largest_remainder_quotas(counts, math.ceil(0.2 * sum(counts.values()) - 1e-12))
    if min(counts.get(0, 0), counts.get(1, 0), quotas.get(0, 0), quotas.get(1, 0)) == 0:
        raise ValueError("a class has too few rows to be split")
    most = max(counts.values())
    sided = _test_sides(rows, repetitions, quotas, most, seed)
    ranked = running_totals(
        sided, ["label"], ["response_id"], [f"test_{r}" for r in range(repetitions)], bucket=None if most > sampling.ROWS_PER_BUCKET else F.lit(0)
    )

    def key(place, repetition, label, test):
        return ((place * repetitions + repetition) * 2 + label) * 2 + test

    # A row's place on its side of a repetition follows from how many tests come before it.
    places = []
    for r in range(repetitions):
        test, tests = F.col(f"test_{r}"), F.col(f"cum_test_{r}")
        place = F.when(test == 1, tests - 1).otherwise(F.col("seq") - tests)
        places.append(F.struct(F.lit(r).alias("repetition"), test.alias("test"), place.alias("place")))
    placed = ranked.select("response_id", "label", F.inline(F.array(*places)))
    placed = placed.withColumn("_key", key(F.col("place"), F.col("repetition"), F.col("label"), F.col("test")))

    def draws(side: str, label: int, number: int, size: int) -> DataFrame:
        repetition, draw_no = (F.col("id") % repetitions).cast("int"), F.floor(F.col("id") / repetitions).cast("int")
        place = F.pmod(seeded_hash(side, seed, repetition, F.lit(label), draw_no), F.lit(size))
        return rows.sparkSession.range(repetitions * number).select(
            key(place, repetition, label, int(side == "test")).alias("_key"), draw_no.alias("draw_no")
        )

    train = draws("train", 0, n, counts[0] - quotas[0]).unionByName(draws("train", 1, n, counts[1] - quotas[1]))
    # Of the train sides, only the few drawn rows go on.
    kept = cut_lineage(placed.join(F.broadcast(train), "_key", "left").where("test = 1 or draw_no is not null"))
    side = F.when(F.col("test") == 1, "test").otherwise("train").alias("side")
    columns = ["repetition", side, "label", "draw_no", "response_id"]
    positives = kept.where("test = 1 and label = 1").withColumn("draw_no", F.col("place").cast("int"))
    negatives = kept.where("test = 1 and label = 0").drop("draw_no").join(draws("test", 0, quotas[1], quotas[0]), "_key")
    return kept.where("test = 0").select(*columns).unionByName(positives.select(*columns)).unionByName(negatives.select(*columns))


def _fit_run(run: dict, X: np.ndarray, y: np.ndarray, ids: np.ndarray, seed: int):
    """A model with the run's settings, and nothing that its scores don't need."""
    if run["model"] == "logistic_regression":
        fit = glm.fit_local(X, y, run["c_value"], run["penalty"])
        return fit.coefficients, fit.intercept
    if run["model"] == "linear_svm":
        return svm.fit_local(X, y, run["c_value"])
    if run["model"] == "knn":
        return X, y, ids
    tried = {"all": X.shape[1], "sqrt": math.isqrt(X.shape[1])}[run["max_features"]]
    return forest.grow_forest(X, y, range(run["n_trees"]), tried, run["min_samples_leaf"], run["bootstrap"], seed).compact()


def _score_runs(runs: dict[int, dict], models: dict[int, tuple], X: np.ndarray, numbers: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every run's id, scores and predicted classes.

    All models were trained on the same sample, so the neighbours in it are searched once for all runs.
    """
    mean, deviation, _ = next(iter(models.values()))
    X = np.concatenate([(X[:, :numbers] - mean) / deviation, X[:, numbers:]], axis=1)
    voting = [r for r in runs if runs[r]["model"] == "knn"]
    if voting:
        votes = [(runs[r]["n_neighbors"], runs[r]["weights"]) for r in voting]
        for run_id, score in zip(voting, knn.local_votes(*models[voting[0]][2], X, votes), strict=True):
            yield run_id, score, score > 0.5
    for run_id, run in runs.items():
        model = models[run_id][2]
        if run["model"] in ("logistic_regression", "linear_svm"):
            margin = X @ model[0] + model[1]
            yield run_id, margin, margin > 0
        elif run["model"] != "knn":
            # Few rows at a time, so that their paths stay in the processor's cache.
            parts = [model.shares(X[at : at + 500], run["max_depth"]).mean(axis=0, dtype=float) for at in range(0, len(X), 500)]
            score = np.concatenate(parts)
            yield run_id, score, score > 0.5


def repeated_run_comparison(spark: SparkSession, data_dir: str, repetitions: int = 10, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Accuracy and area under the ROC curve of every stored run's settings over fresh balanced samples.

    Every repetition and run is trained in a task of its own, whatever kind of model it is.
    """
    import pandas as pd

    cat = catalog(spark, data_dir)
    stored = [r.asDict() for r in tables(spark, data_dir).model_runs.collect()]
    runs = {
        r["run_id"]: r for r in stored
        if r["model"] in GRIDS and all(r[s] is not None for s in GRIDS[r["model"]] if s not in NOT_STORED | {"max_depth"})
    }
    rows = cut_lineage(clean(spark, data_dir, cat))
    numbers = len(cat.numeric)
    samples = repeated_samples(rows.select("response_id", "label"), repetitions, n, seed)
    drawn = samples.join(rows.drop("label", "site_id", "collected_at"), "response_id")
    # Only drawn respondents are encoded.
    vectors, _ = encoded_vectors(drawn, cat, encoding.fit_scaler(rows, [f.name for f in cat.numeric]))
    data = cut_lineage(vectors.select(*samples.columns, "features"))
    ship_package(spark)
    ids = F.explode(F.array(*[F.lit(r).cast("bigint") for r in runs])).alias("run_id")
    train = data.where("side = 'train'").select("*", ids)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["label", "draw_no"])
        X, y = np.stack(pdf["features"].to_numpy()).astype(float), pdf["label"].to_numpy(float)
        mean, deviation = X[:, :numbers].mean(axis=0), X[:, :numbers].std(axis=0)
        deviation[deviation == 0] = 1
        X[:, :numbers] = (X[:, :numbers] - mean) / deviation
        run, repetition = int(pdf["run_id"].iloc[0]), int(pdf["repetition"].iloc[0])
        model = _fit_run(runs[run], X, y, pdf["response_id"].to_numpy(), seed + repetition)
        return pd.DataFrame({"repetition": [repetition], "run_id": [run], "model": [pickle.dumps((mean, deviation, model))]})

    tasks = train.repartition(repetitions * max(1, len(runs)), "repetition", "run_id").groupBy("repetition", "run_id")
    fitted = tasks.applyInPandas(fit, "repetition int, run_id bigint, model binary").collect() if runs else []
    # A model is at most about as large as its sample times its trees, so all of them fit on every executor.
    models = spark.sparkContext.broadcast({(m["repetition"], m["run_id"]): bytes(m["model"]) for m in fitted})

    def score(batches):
        loaded = {}
        for pdf in batches if runs else ():
            for repetition, part in pdf.groupby("repetition"):
                if repetition not in loaded:
                    loaded = {repetition: {run_id: pickle.loads(models.value[repetition, run_id]) for run_id in runs}}
                label = part["label"].to_numpy()
                for run_id, scores, predicted in _score_runs(runs, loaded[repetition], np.stack(part["features"].to_numpy()), numbers):
                    yield pd.DataFrame({
                        "run_id": run_id, "repetition": int(repetition), "label": label, "score": scores, "correct": predicted == (label == 1),
                    })

    test = data.where("side = 'test'").select("repetition", "label", "features")
    # Scoring takes far longer than its few bytes suggest, so the number of tasks follows the rows.
    test = test.repartitionByRange(max(16, math.ceil(test.count() / SCORED_PER_TASK)), "repetition", F.hash("features"))
    scored = cut_lineage(test.mapInPandas(score, "run_id bigint, repetition int, label int, score double, correct boolean"))
    by = ["run_id", "repetition"]
    figures = scored.groupBy(*by).agg(F.avg(F.col("correct").cast("double")).alias("accuracy")).join(roc.roc_auc(scored, by), by)
    path = f"{job_dir(spark, 'repeated_run_comparison')}/figures"
    figures.write.parquet(path)
    summary = spark.read.parquet(path).groupBy("run_id").agg(
        F.count("*").cast("int").alias("repetitions"), F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("sd_accuracy"),
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("sd_auc"),
    )
    return tables(spark, data_dir).model_runs.select("run_id", "model").join(summary, "run_id", "left").select(
        "run_id", "model", F.coalesce("repetitions", F.lit(0)).alias("repetitions"), "mean_accuracy", "sd_accuracy", "mean_auc", "sd_auc"
    )
