"""Evaluation of stored model runs against the respondents' current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kardia.functions.text import canonical_level
from kardia.operators import metrics, roc
from kardia.operators.dedup import current_respondents
from kardia.plans.common import CURRENT_RESPONDENTS_SQL, LABEL_SQL, catalog, labels, tables
from kardia.sources.published import publish
from kardia.sources.reports import read_report_csv, write_report_csv

RUN = ["run_id"]


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated stored scores joined to the respondents' labels."""
    return metrics.scored_rows(tables(spark, data_dir).model_scores, labels(spark, data_dir))


# Stored scores with labels, as DuckDB SQL (latest score per run and respondent, the
# current label per respondent, unscored and unlabelled rows dropped).
SCORED_ROWS_SQL = f"""
SELECT s.run_id, s.response_id, s.score, s.predicted, l.label
FROM (SELECT * FROM model_scores
      QUALIFY row_number() OVER (PARTITION BY run_id, response_id ORDER BY scored_at DESC) = 1) s
JOIN (SELECT response_id, {LABEL_SQL} AS label FROM ({CURRENT_RESPONDENTS_SQL}) cur) l
  ON s.response_id = l.response_id
WHERE s.score IS NOT NULL AND s.predicted IS NOT NULL AND l.label IS NOT NULL
"""


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct stored predictions per run."""
    return metrics.accuracy(scored(spark, data_dir), RUN)


ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*)::BIGINT AS rows, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({SCORED_ROWS_SQL}) GROUP BY run_id
"""


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per run: actual classes as rows, predicted classes as columns."""
    return metrics.confusion_matrix(metrics.confusion_totals(scored(spark, data_dir), RUN), RUN)


CONFUSION_MATRIX_BY_RUN_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}), a AS (SELECT 0 AS actual UNION ALL SELECT 1)
SELECT r.run_id, a.actual,
       (SELECT count(*) FROM s WHERE s.run_id = r.run_id AND s.label = a.actual AND s.predicted = 0)::BIGINT AS pred_0,
       (SELECT count(*) FROM s WHERE s.run_id = r.run_id AND s.label = a.actual AND s.predicted = 1)::BIGINT AS pred_1
FROM (SELECT DISTINCT run_id FROM s) r, a
"""


def classification_report_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means per run."""
    return metrics.classification_report(metrics.confusion_totals(scored(spark, data_dir), RUN), RUN)


CLASSIFICATION_REPORT_BY_RUN_SQL = f"""
WITH t AS (
  SELECT run_id,
         count(*) FILTER (WHERE label = 0 AND predicted = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0)::DOUBLE AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1)::DOUBLE AS tp
  FROM ({SCORED_ROWS_SQL}) GROUP BY run_id),
c AS (
  SELECT run_id, tn, fp, fn, tp,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         tn + fp AS s0, tp + fn AS s1 FROM t),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
             coalesce((tp + tn) / nullif(s0 + s1, 0), 0) AS acc FROM c)
SELECT run_id, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, acc FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT run_id, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), s0 + s1 FROM f
"""


def roc_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve per run."""
    return roc.roc_curve(scored(spark, data_dir), RUN)


ROC_CURVE_BY_RUN_SQL = f"""
WITH c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({SCORED_ROWS_SQL}) GROUP BY run_id, score),
k AS (SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             lead(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS npos,
             lead(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS nneg,
             row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS rn
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
kept AS (SELECT * FROM k WHERE P > 0 AND N > 0 AND (rn = 1 OR npos IS NULL OR npos <> pos OR nneg <> neg))
SELECT run_id, 0 AS point_no, 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM kept WHERE rn = 1
UNION ALL
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY score DESC))::INT AS point_no, score, fps / N, tps / P FROM kept
"""


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run with both classes."""
    return roc.roc_auc(scored(spark, data_dir), RUN)


ROC_AUC_BY_RUN_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY ALL),
k AS (SELECT *, sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps FROM c)
SELECT run_id, sum(neg * (2 * tps - pos)) / (2.0 * sum(pos) * sum(neg)) AS auc
FROM k GROUP BY run_id HAVING sum(pos) > 0 AND sum(neg) > 0
"""


def roc_interpolated_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's ROC curve resampled at 100 evenly spaced false-positive rates."""
    return roc.roc_interpolated(scored(spark, data_dir), RUN)


def roc_mean_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resampled ROC curve per model type with its area and spreads over runs."""
    s = scored(spark, data_dir)
    runs = tables(spark, data_dir).model_runs.select("run_id", "model")
    curves = roc.roc_interpolated(s, RUN).join(runs, "run_id")
    aucs = roc.roc_auc(s, RUN).join(runs, "run_id")
    return roc.mean_roc(curves, aucs, ["model"])


def threshold_confusion_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of each run at every distinct score threshold."""
    return roc.threshold_sweep(scored(spark, data_dir), RUN)


THRESHOLD_CONFUSION_SWEEP_SQL = f"""
WITH c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM ({SCORED_ROWS_SQL}) GROUP BY run_id, score),
k AS (SELECT *, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
      FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
SELECT run_id, score AS threshold, tps::BIGINT AS tp, fps::BIGINT AS fp, (N - fps)::BIGINT AS tn, (P - tps)::BIGINT AS fn FROM k
"""


def model_comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs on one table: accuracy, class-1 precision, recall, F1 and AUC, ranked by AUC."""
    s = scored(spark, data_dir)
    summary = metrics.class_one_summary(metrics.confusion_totals(s, RUN), RUN)
    aucs = roc.roc_auc(s, RUN)
    runs = tables(spark, data_dir).model_runs.select("run_id", "model")
    out = summary.join(aucs, "run_id", "inner").join(runs, "run_id", "left")
    # One row per run: this window ranks runs, not scored rows.
    w = Window.orderBy(F.col("auc").desc())
    return out.select(
        "run_id", "model", "rows", "accuracy", "precision_1", "recall_1", "f1_1", "auc",
        F.rank().over(w).cast("int").alias("auc_rank"),
    )


MODEL_COMPARISON_SUMMARY_SQL = f"""
WITH t AS (
  SELECT run_id, count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND predicted = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0)::DOUBLE AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1)::DOUBLE AS tp
  FROM ({SCORED_ROWS_SQL}) GROUP BY run_id),
m AS (SELECT run_id, n, (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS p1,
             coalesce(tp / nullif(tp + fn, 0), 0) AS r1 FROM t),
a AS ({ROC_AUC_BY_RUN_SQL})
SELECT m.run_id, r.model, m.n::BIGINT AS rows, m.accuracy, m.p1 AS precision_1, m.r1 AS recall_1,
       coalesce(2 * m.p1 * m.r1 / nullif(m.p1 + m.r1, 0), 0) AS f1_1, a.auc,
       (rank() OVER (ORDER BY a.auc DESC))::INT AS auc_rank
FROM m JOIN a ON m.run_id = a.run_id LEFT JOIN model_runs r ON m.run_id = r.run_id
"""


def subgroup_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, TPR and FPR per run within each sex and age band."""
    cat = catalog(spark, data_dir)
    s = scored(spark, data_dir)
    cur = current_respondents(tables(spark, data_dir).survey_responses.select("response_id", "loaded_at", "sex", "age_category"))
    groups = cur.select(
        "response_id",
        canonical_level(F.col("sex"), cat.get("sex").levels).alias("sex"),
        canonical_level(F.col("age_category"), cat.get("age_category").levels).alias("age_category"),
    )
    return metrics.subgroup_rates(s.join(groups, "response_id", "inner"), ["run_id", "sex", "age_category"])


SUBGROUP_METRICS_BY_RUN_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
cur AS ({CURRENT_RESPONDENTS_SQL}),
lv AS (SELECT field_name, unnest(levels) AS level FROM field_catalog WHERE field_name IN ('sex', 'age_category')),
g AS (SELECT cur.response_id,
             (SELECT level FROM lv WHERE field_name = 'sex'
               AND lower(level) = lower(regexp_replace(cur.sex, '^\\s+|\\s+$', '', 'g'))) AS sex,
             (SELECT level FROM lv WHERE field_name = 'age_category'
               AND lower(level) = lower(regexp_replace(cur.age_category, '^\\s+|\\s+$', '', 'g'))) AS age_category
      FROM cur)
SELECT s.run_id, g.sex, g.age_category, count(*)::BIGINT AS rows, (count(*) FILTER (WHERE label = 1))::BIGINT AS positives,
       avg(CASE WHEN label = predicted THEN 1.0 ELSE 0.0 END) AS accuracy,
       (count(*) FILTER (WHERE label = 1 AND predicted = 1))::DOUBLE / nullif(count(*) FILTER (WHERE label = 1), 0) AS tpr,
       (count(*) FILTER (WHERE label = 0 AND predicted = 1))::DOUBLE / nullif(count(*) FILTER (WHERE label = 0), 0) AS fpr
FROM s JOIN g ON s.response_id = g.response_id
GROUP BY s.run_id, g.sex, g.age_category
"""


def calibration_bins_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table per run: mean score against observed rate in ten score bins."""
    return metrics.calibration_bins(scored(spark, data_dir), RUN, bins=10)


CALIBRATION_BINS_BY_RUN_SQL = f"""
SELECT run_id,
       (CASE WHEN score >= 0.9 THEN 9 WHEN score >= 0.8 THEN 8 WHEN score >= 0.7 THEN 7 WHEN score >= 0.6 THEN 6
             WHEN score >= 0.5 THEN 5 WHEN score >= 0.4 THEN 4 WHEN score >= 0.3 THEN 3 WHEN score >= 0.2 THEN 2
             WHEN score >= 0.1 THEN 1 ELSE 0 END)::INT AS bin,
       count(*)::BIGINT AS rows, avg(score) AS mean_score, avg(label::DOUBLE) AS observed_rate
FROM ({SCORED_ROWS_SQL}) GROUP BY ALL
"""


def approx_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram AUC per run: one aggregation pass, error below half the in-bin pair share."""
    return roc.approx_auc_histogram(scored(spark, data_dir), RUN).select("run_id", "auc")


# The reports take the place of earlier ones under this name.
REPORTS = "evaluation-reports"


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's confusion matrix and classification report as headed CSV files
    (row labels first, under an empty header) and return the reports read back."""
    s = scored(spark, data_dir)
    totals = metrics.confusion_totals(s, RUN).cache()
    cm = metrics.confusion_matrix(totals, RUN).select("run_id", "actual", F.col("pred_0").alias("0"), F.col("pred_1").alias("1"))
    report = metrics.classification_report(totals, RUN).withColumnRenamed("f1_score", "f1-score")

    def write(folder: str) -> None:
        write_report_csv(cm, f"{folder}/confusion_matrix", "actual", "run_id")
        write_report_csv(report, f"{folder}/classification_report", "row_label", "run_id")

    out = publish(spark, REPORTS, write)
    back = read_report_csv(spark, f"{out}/classification_report", "row_label", ["precision", "recall", "f1-score", "support"])
    return back.select(
        F.col("run_id").cast("bigint"), "row_label", "precision", "recall", F.col("`f1-score`").alias("f1_score"), "support"
    )
