"""Classification metrics as aggregations: scored rows, confusion counts, reports,
calibration and subgroup rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kardia.functions.numeric import safe_div
from kardia.operators.dedup import latest_per_key


def scored_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored scores with their true labels.

    Exact repeats count once; per (run, respondent) only the latest ``scored_at``
    counts; rows without a score or prediction, or whose respondent has no label, are
    dropped.  Scores are first hash-partitioned by respondent, so the re-score
    window and the label join share one shuffle.
    """
    s = scores.select("run_id", "response_id", "scored_at", "score", "predicted").repartition("response_id")
    latest = latest_per_key(s, ["run_id", "response_id"], "scored_at")
    latest = latest.where(F.col("score").isNotNull() & F.col("predicted").isNotNull())
    return latest.join(labels, "response_id", "inner").select(
        "run_id", "response_id", "score", F.col("predicted").cast("int").alias("predicted"), F.col("label").cast("int").alias("label")
    )


def confusion_totals(df: DataFrame, group_cols: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    """``tn, fp, fn, tp`` per group in one aggregation."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Two rows per group (actual 0 and 1, always present) with ``pred_0`` and ``pred_1``."""
    rows = F.array(
        F.struct(F.lit(0).alias("actual"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit(1).alias("actual"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
    )
    return totals.select(*group_cols, F.inline(rows)).select(
        *group_cols, "actual", F.col("pred_0").cast("bigint"), F.col("pred_1").cast("bigint")
    )


def _class_row(tp: Column, fp: Column, fn: Column, support: Column):
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    f1 = safe_div(2 * precision * recall, precision + recall)
    return precision, recall, f1, support.cast("double")


def classification_report(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Five rows per group: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.

    Per class: precision, recall, F1 and support (its actual count); a zero
    denominator gives 0.  The accuracy row repeats accuracy in all four columns.
    Macro is the plain mean of the class rows, weighted the support-weighted mean.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f1_1, s1 = _class_row(tp, fp, fn, tp + fn)
    p0, r0, f1_0, s0 = _class_row(tn, fn, fp, tn + fp)
    total = s0 + s1
    acc = safe_div(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1_score"), s.alias("support"))

    def wmean(a, b):
        return safe_div(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, acc),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f1_0, f1_1), total),
    )
    return totals.select(*group_cols, F.inline(rows))


def class_one_summary(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """rows, accuracy and class-1 precision, recall and F1 per group."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f1_1, _ = _class_row(tp, fp, fn, tp + fn)
    rows = tn + fp + fn + tp
    return totals.select(
        *group_cols, rows.cast("bigint").alias("rows"), safe_div(tp + tn, rows).alias("accuracy"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1_1.alias("f1_1"),
    )


def accuracy(df: DataFrame, group_cols: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy")
    )


def calibration_bins(df: DataFrame, group_cols: Sequence[str], bins: int = 10, score: str = "score", label: str = "label") -> DataFrame:
    """Reliability table: bin ``b`` holds scores in ``[b/bins, (b+1)/bins)``; 1.0 goes to the last bin."""
    s = F.col(score)
    b = sum((F.when(s >= F.lit(i / bins), 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    return df.withColumn("bin", b.cast("int")).groupBy(*group_cols, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(s).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("observed_rate")
    )


def subgroup_rates(df: DataFrame, group_cols: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    """rows, positives, accuracy, TPR and FPR per group (null on a zero denominator)."""
    y, p = F.col(label), F.col(pred)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y == p).alias("_correct"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
    )
    return agg.select(
        *group_cols, "rows", "positives",
        (F.col("_correct") / F.col("rows")).alias("accuracy"),
        safe_div(F.col("_tp"), F.col("positives"), None).alias("tpr"),
        safe_div(F.col("_fp"), F.col("rows") - F.col("positives"), None).alias("fpr"),
    )
