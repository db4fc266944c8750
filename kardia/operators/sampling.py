"""Exact, seeded, partition-independent splits, folds and draws.

Every choice is a function of a seeded hash of the row key (see
``kardia.functions.hashing``), and every rank within a class is computed with the
bucketed prefix sum of ``kardia.operators.prefix``: a class of any size is spread
over many tasks, never sent whole to one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kardia.functions.hashing import seeded_hash
from kardia.operators.prefix import running_totals

HASH_BITS = 60
# Aim for about this many rows per bucket when ranking by a uniform hash.
ROWS_PER_BUCKET = 1 << 20
# A range of hashes in which a split looks for the end of a quota has about this many rows.
ROWS_PER_RANGE = 20_000
MOST_CLASSES = 1000


def hash_bits_for(n: int) -> int:
    """Bucket bits so that a class of ``n`` rows has about ROWS_PER_BUCKET rows per bucket."""
    return max(0, min(24, math.ceil(math.log2(max(1, n) / ROWS_PER_BUCKET)))) if n > ROWS_PER_BUCKET else 0


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (one small aggregation; a handful of rows reach the driver)."""
    rows = df.groupBy(label).count().limit(MOST_CLASSES + 1).collect()
    if len(rows) > MOST_CLASSES:
        raise ValueError(f"column {label} has more than {MOST_CLASSES} classes")
    return {int(r[label]): int(r["count"]) for r in rows}


def by_class(label: str, values: dict[int, int]) -> Column:
    """The value of a row's class."""
    return F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in values.items() for x in pair]), F.col(label).cast("bigint"))


def rank_by_hash(df: DataFrame, group_cols: Sequence[str], tag: str, seed: int, id_col: str, n_max: int) -> DataFrame:
    """Add ``seq``: 0-based rank within the group in ``(h(tag, seed, id), id)`` order."""
    bits = hash_bits_for(n_max)
    data = df.withColumn("_h", seeded_hash(tag, seed, id_col))
    bucket = F.shiftright(F.col("_h"), HASH_BITS - bits) if bits else F.lit(0)
    return running_totals(data, group_cols, ["_h", id_col], [], bucket=bucket).drop("_h")


def rank_by_key(df: DataFrame, group_cols: Sequence[str], key: str, n_max: int) -> DataFrame:
    """Add ``seq``: 0-based rank within the group in ascending ``key`` order (unique key)."""
    return running_totals(df, group_cols, [key], [], bucket=F.lit(0) if n_max <= ROWS_PER_BUCKET else None)


def largest_remainder_quotas(counts: dict[int, int], total_quota: int) -> dict[int, int]:
    """Split ``total_quota`` across classes in proportion to their sizes: floors first,
    leftovers to the largest remainders, ties to the smaller label."""
    n = sum(counts.values())
    exact = {c: total_quota * k / n for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total_quota - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "label", id_col: str = "response_id", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``side`` ('train' / 'test') with exact per-class test quotas.

    ``n_test = ceil(test_size * n)``; class quotas by largest remainders; within a
    class the rows first in seeded-hash order go to test.
    """
    counts = class_counts(df, label)
    if not counts:
        raise ValueError("cannot split an empty table")
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, math.ceil(test_size * n - 1e-12))
    # Only where a quota ends do ranks matter: whole hash ranges before it are test, all after it train.
    bits = max(0, min(24, math.ceil(math.log2(max(counts.values()) / ROWS_PER_RANGE))))
    hashed = df.withColumn("_h", seeded_hash("split", seed, id_col))
    part = F.shiftright("_h", HASH_BITS - bits) if bits else F.lit(0).cast("bigint")
    before = Window.partitionBy(label).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy(label, part.alias("_part")).count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    quota = by_class(label, quotas)
    ends = {r[label]: r for r in sizes.where((F.col("_before") < quota) & (F.col("_before") + F.col("count") >= quota)).collect()}
    # A class without test rows ends before its first range.
    end = by_class(label, {c: ends[c]["_part"] if c in ends else -1 for c in quotas})
    left = by_class(label, {c: quotas[c] - ends[c]["_before"] if c in ends else 0 for c in quotas})
    within = Window.partitionBy(label).orderBy("_h", id_col)
    apart = hashed.where(part != end).withColumn("side", F.when(part < end, "test").otherwise("train"))
    ranked = hashed.where(part == end).withColumn("_r", F.row_number().over(within))
    ranked = ranked.withColumn("side", F.when(F.col("_r") <= left, "test").otherwise("train")).drop("_r")
    return apart.unionByName(ranked).drop("_h")


def fold_of(j: Column, n: int, k: int) -> Column:
    """Unshuffled stratified fold of position ``j`` in a class of ``n`` rows: ``k``
    contiguous blocks, block ``f`` holding as many rows as positions with ``j % k == f``."""
    bounds, acc = [], 0
    for f in range(k):
        acc += n // k + (1 if f < n % k else 0)
        bounds.append(acc)
    expr = None
    for f, b in enumerate(bounds):
        cond = j < F.lit(b)
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return expr.otherwise(F.lit(k - 1))


def stratified_kfold(df: DataFrame, label: str = "label", order_col: str = "response_id", k: int = 5) -> DataFrame:
    """Add ``fold``: within each class, rows in ``order_col`` order cut into ``k`` blocks."""
    counts = class_counts(df, label)
    ranked = rank_by_key(df, [label], order_col, max(counts.values()) if counts else 1)
    fold = None
    for c, n in counts.items():
        cond = F.col(label) == F.lit(c)
        f = fold_of(F.col("seq"), n, k)
        fold = F.when(cond, f) if fold is None else fold.when(cond, f)
    return ranked.withColumn("fold", fold.cast("int")).drop("seq")


def draws_table(spark: SparkSession, counts: dict[int, int], n: dict[int, int], tag: str, seed: int) -> DataFrame:
    """``(label, draw_no, pos)``: ``n[c]`` uniform positions in ``[0, counts[c])`` per class.

    Its size is the requested number of draws, known before any data is read.
    """
    parts = []
    for c, m in sorted(n.items()):
        if m <= 0:
            continue
        if counts.get(c, 0) == 0:
            raise ValueError(f"class {c} is empty; cannot draw from it")
        r = spark.range(m).select(F.lit(c).alias("label"), F.col("id").cast("int").alias("draw_no"))
        pos = F.pmod(seeded_hash(tag, seed, F.col("label"), F.col("draw_no")), F.lit(counts[c]))
        parts.append(r.withColumn("pos", pos))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def draw_with_replacement(
    df: DataFrame, n: int | dict[int, int], tag: str, seed: int = 42, label: str = "label", id_col: str = "response_id"
) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement per class, numbered ``draw_no``.

    Rows of a class are numbered by ``id_col``; draw ``i`` takes position
    ``h(tag, seed, label, i) mod class_size``.  Only labels and ids are ranked; the drawn
    rows are then looked up by them.  Repeats stay separate rows.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    want = n if isinstance(n, dict) else {c: n for c in counts}
    draws = draws_table(spark, counts, want, tag, seed)
    rows = df.withColumnRenamed(label, "label")
    key = F.struct("label", F.col(id_col).alias("id")).alias("_key")  # null ids in a struct equal each other
    ranked = rank_by_key(rows.select("label", id_col), ["label"], id_col, max(counts.values()))
    drawn = ranked.join(draws.withColumnRenamed("pos", "seq"), ["label", "seq"]).select(key, "draw_no", "seq")
    # Rows that share an id are told apart by their number among them.
    copy = F.dense_rank().over(Window.partitionBy("_key").orderBy("seq")).alias("copy")
    drawn = drawn.select("_key", "draw_no", copy).groupBy("_key").agg(F.collect_list(F.struct("copy", "draw_no")).alias("_draws"))
    found = rows.withColumn("_key", key).join(drawn, "_key")
    found = found.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    own = F.filter("_draws", lambda d: d["copy"] == F.col("_copy"))
    return found.select(*rows.columns, F.explode(own["draw_no"]).alias("draw_no"))


def sample_n(df: DataFrame, n: int, seed: int = 42, id_col: str = "response_id") -> DataFrame:
    """Exactly ``n`` distinct rows (fewer if fewer exist), every set equally likely:
    the ``n`` smallest seeded hashes, a distributed top-k."""
    h = seeded_hash("sample", seed, id_col)
    return df.withColumn("_h", h).orderBy("_h", id_col).limit(n).drop("_h")
