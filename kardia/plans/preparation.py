"""Preparing respondents for training: encoding, scaling, splits, folds and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kardia.operators import encoding, sampling
from kardia.operators.stored_models import load_linear_runs, score_with_runs
from kardia.operators.respondents import valid_numeric
from kardia.plans.common import CLEAN_NUMERIC_RESPONDENTS_SQL, CURRENT_RESPONDENTS_SQL, catalog, clean, respondents, tables
from kardia.session import cut_lineage, job_dir
from kardia.sources.catalog import Catalog

SEED = 42
# The stored run whose z-score statistics define the shared feature vectors.
VECTOR_RUN = 70001


def one_hot_encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for every raw level observed among respondents, all levels kept (long form)."""
    cat = catalog(spark, data_dir)
    fields = [f.name for f in cat.categorical]
    cur = respondents(spark, data_dir).select("response_id", *fields)
    levels = encoding.observed_levels(cur, fields)
    return encoding.one_hot_long(cur, levels, fields)


def one_hot_fitted_apply(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-10-01", handle_unknown: str = "ignore", write_unseen: bool = True
) -> DataFrame:
    """Learn levels on respondents collected before ``cutoff`` and apply them to the rest.

    Unseen values give all-zero indicators (``handle_unknown='ignore'``) and are listed
    per field with counts; ``handle_unknown='error'`` fails on them instead.
    """
    cat = catalog(spark, data_dir)
    fields = [f.name for f in cat.categorical]
    cur = respondents(spark, data_dir).select("response_id", "collected_at", *fields)
    edge = F.lit(dt.datetime.fromisoformat(cutoff)).cast("timestamp_ntz")
    fit_rows = cur.where(F.col("collected_at") < edge)
    apply_rows = cur.where(F.col("collected_at") >= edge)
    levels = encoding.observed_levels(fit_rows, fields)
    unseen = encoding.unseen_values(apply_rows, levels, fields)
    if handle_unknown == "error":
        bad = unseen.limit(5).collect()
        if bad:
            raise ValueError(f"values unseen in fitting: {[(r['field_name'], r['value']) for r in bad]}")
    elif write_unseen:
        unseen.write.mode("overwrite").parquet(job_dir(spark, "one_hot_unseen_values"))
    return encoding.one_hot_long(apply_rows, levels, fields)


def numeric_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of each numeric field over clean respondents."""
    cat = catalog(spark, data_dir)
    return encoding.scaler_stats_frame(clean(spark, data_dir, cat), [f.name for f in cat.numeric])


NUMERIC_SCALER_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS field_name, count(*)::BIGINT AS n, avg({c}) AS mean,
           CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale
        FROM ({CLEAN_NUMERIC_RESPONDENTS_SQL})"""
    for c in ("bmi", "physical_health", "mental_health", "sleep_time")
)


def _run_stats(spark: SparkSession, data_dir: str, cat: Catalog, run_id: int = VECTOR_RUN) -> encoding.ScalerStats:
    run = load_linear_runs(tables(spark, data_dir).model_weights, tables(spark, data_dir).model_runs, [run_id], cat)[0]
    missing = [k for k, v in run.numeric.items() if v[1] is None or v[2] is None]
    if missing or len(run.numeric) < len(cat.numeric):
        raise ValueError(f"run {run_id} lacks z-score statistics for {missing or 'some numeric fields'}")
    return encoding.ScalerStats({k: v[1] for k, v in run.numeric.items()}, {k: v[2] for k, v in run.numeric.items()})


def zscore_apply(spark: SparkSession, data_dir: str, run_id: int = VECTOR_RUN) -> DataFrame:
    """Each respondent's numerics z-scored with a stored run's statistics (null when invalid)."""
    cat = catalog(spark, data_dir)
    stats = _run_stats(spark, data_dir, cat, run_id)
    cur = respondents(spark, data_dir)
    cols = [f.name for f in cat.numeric]
    return cur.select(
        "response_id",
        *[F.when(valid_numeric(cat, c), (F.col(c) - F.lit(stats.center[c])) / F.lit(stats.scale[c])).alias(f"{c}_z") for c in cols],
    )


def _z_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND {c} BETWEEN "
        f"(SELECT min_value FROM field_catalog WHERE field_name = '{c}') AND (SELECT max_value FROM field_catalog WHERE field_name = '{c}') "
        f"THEN ({c} - (SELECT center FROM model_weights WHERE run_id = 70001 AND feature = '{c}')) / "
        f"(SELECT scale FROM model_weights WHERE run_id = 70001 AND feature = '{c}') END AS {c}_z"
    )


# Each respondent's numerics z-scored with run 70001's statistics, as DuckDB SQL.
ZSCORE_APPLY_SQL = f"""
SELECT response_id, {_z_sql('bmi')}, {_z_sql('physical_health')}, {_z_sql('mental_health')}, {_z_sql('sleep_time')}
FROM ({CURRENT_RESPONDENTS_SQL}) cur
"""


def encoded_vectors(df: DataFrame, cat: Catalog, stats: encoding.ScalerStats, out: str = "features") -> tuple[DataFrame, list[str]]:
    """The 50-wide vector: z-scored numerics, then catalog indicators (fields in
    catalog order, levels in catalog order)."""
    num = [f.name for f in cat.numeric]
    scaled = stats.apply(df, num, suffix="__z")
    vec, names = encoding.assemble(scaled, [f"{c}__z" for c in num], [(f.name, f.levels) for f in cat.categorical], out)
    names = num + names[len(num):]
    vec = vec.withColumn(out, F.col(out).alias(out, metadata={"feature_names": names}))
    return vec.drop(*[f"{c}__z" for c in num]), names


def feature_vector_assemble(spark: SparkSession, data_dir: str, write_names: bool = True) -> DataFrame:
    """Each clean respondent's 50-wide encoded vector; the names ride in the column
    metadata and are written beside the vectors."""
    cat = catalog(spark, data_dir)
    stats = _run_stats(spark, data_dir, cat)
    vec, names = encoded_vectors(clean(spark, data_dir, cat), cat, stats)
    if write_names:
        spark.createDataFrame(list(enumerate(names)), "feature_no int, feature string").coalesce(1).write.mode("overwrite").parquet(
            job_dir(spark, "feature_names")
        )
    return vec.select("response_id", "label", "features")


def linear_model_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent scored by every stored linear run: margin, probability, class."""
    cat = catalog(spark, data_dir)
    t = tables(spark, data_dir)
    runs = load_linear_runs(t.model_weights, t.model_runs, catalog=cat)
    return score_with_runs(respondents(spark, data_dir), runs, cat)


def coefficients_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weights per stored run, largest first; ties by feature name."""
    w = tables(spark, data_dir).model_weights.select("run_id", "feature", "coefficient")
    win = Window.partitionBy("run_id").orderBy(F.col("coefficient").desc(), F.col("feature").asc())
    return w.select("run_id", F.row_number().over(win).cast("int").alias("rank"), "feature", "coefficient")


COEFFICIENTS_RANKED_SQL = """
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY coefficient DESC, feature ASC))::INT AS rank,
       feature, coefficient FROM model_weights
"""


def split_clean(spark: SparkSession, data_dir: str, seed: int = SEED, cat: Catalog | None = None) -> DataFrame:
    """Clean respondents with their split side, materialised once in the checkpoint
    folder: the class counts, quotas and ranks that follow all read it again."""
    cat = cat or catalog(spark, data_dir)
    c = cut_lineage(clean(spark, data_dir, cat))
    return cut_lineage(sampling.stratified_split(c, seed=seed))


def stratified_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean respondents split 80/20 with exact, seeded per-class test quotas."""
    return split_clean(spark, data_dir).select("response_id", "label", "side")


def stratified_kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five unshuffled stratified folds in respondent-id order within each class."""
    df = clean(spark, data_dir).select("response_id", "label")
    return sampling.stratified_kfold(df, k=k).select("response_id", "label", "fold")


# Unshuffled stratified folds of the clean respondents, as DuckDB SQL: rows of a class
# in id order, block f holding as many rows as positions j with j % 5 = f.
STRATIFIED_KFOLD_ASSIGN_SQL = f"""
WITH c AS ({CLEAN_NUMERIC_RESPONDENTS_SQL}),
r AS (SELECT response_id, label, row_number() OVER (PARTITION BY label ORDER BY response_id) - 1 AS j,
             count(*) OVER (PARTITION BY label) AS n FROM c)
SELECT response_id, label,
       (CASE WHEN j < (n // 5) + least(1, n % 5) THEN 0
             WHEN j < 2 * (n // 5) + least(2, n % 5) THEN 1
             WHEN j < 3 * (n // 5) + least(3, n % 5) THEN 2
             WHEN j < 4 * (n // 5) + least(4, n % 5) THEN 3 ELSE 4 END)::INT AS fold
FROM r
"""


def draw_with_replacement(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement per class among clean respondents."""
    df = clean(spark, data_dir).select("response_id", "label")
    return sampling.draw_with_replacement(df, n, "draw", seed).select("label", "draw_no", "response_id")


def balanced_train(split: DataFrame, n: int = 1000, seed: int = SEED) -> DataFrame:
    """``n`` draws with replacement per class from the train side (repeats kept)."""
    return sampling.draw_with_replacement(split.where(F.col("side") == "train").drop("side"), n, "train", seed)


def balanced_test(split: DataFrame, seed: int = SEED) -> DataFrame:
    """Every test positive once (``draw_no`` = rank by id) plus as many negatives drawn
    with replacement."""
    test = split.where(F.col("side") == "test").drop("side")
    pos = test.where(F.col("label") == 1)
    counts = sampling.class_counts(test)
    p = counts.get(1, 0)
    if p == 0:
        raise ValueError("the test side has no positives")
    ranked = sampling.rank_by_key(pos, ["label"], "response_id", p).withColumn("draw_no", F.col("seq").cast("int")).drop("seq")
    neg = sampling.draw_with_replacement(test.where(F.col("label") == 0), {0: p}, "test", seed)
    return ranked.unionByName(neg.select(*ranked.columns))


def balanced_train_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """1,000 drawn positives and 1,000 drawn negatives from the training side."""
    s = balanced_train(split_clean(spark, data_dir), n)
    return s.select("label", "draw_no", "response_id", "bmi", "physical_health", "mental_health", "sleep_time", "age_category", "sex")


def balanced_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test positive plus as many negatives drawn with replacement."""
    return balanced_test(split_clean(spark, data_dir)).select("label", "draw_no", "response_id")


def sample_n_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` distinct respondents, uniformly at random, fixed by the seed."""
    cur = respondents(spark, data_dir).select("response_id", "site_id", "heart_disease", "age_category", "bmi")
    return sampling.sample_n(cur, n, seed)


def fold_leakage_audit(spark: SparkSession, data_dir: str, n: int = 1000, k: int = 5) -> DataFrame:
    """Per class: draws, distinct respondents and respondents whose repeated draws fall
    into more than one cross-validation fold (folds cut the draw order in ``k`` blocks)."""
    s = balanced_train(split_clean(spark, data_dir), n)
    fold = sampling.fold_of(F.col("draw_no"), n, k)
    per_id = s.withColumn("fold", fold).groupBy("label", "response_id").agg(
        F.count(F.lit(1)).alias("draws"), F.countDistinct("fold").alias("folds")
    )
    return per_id.groupBy("label").agg(
        F.sum("draws").cast("bigint").alias("draws"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("folds") > 1).alias("leaked_ids"),
    )
