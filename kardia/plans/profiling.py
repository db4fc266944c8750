"""Profiles of the raw survey table: duplicates, nulls, levels, validity, arrival delays
and label prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kardia.functions.text import canonical_level, exact_yes_no_label
from kardia.operators import profile
from kardia.operators.respondents import label_column
from kardia.plans.common import CURRENT_RESPONDENTS_SQL, LABEL_SQL, catalog, respondents, tables
from kardia.session import job_dir


def responses_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each respondent: the row with the greatest ``loaded_at``."""
    return respondents(spark, data_dir)


RESPONSES_DEDUP_LATEST_SQL = CURRENT_RESPONDENTS_SQL


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome as a plain value map: exactly 'Yes' is 1, exactly 'No' is 0, else null."""
    cat = catalog(spark, data_dir)
    lab = cat.label
    s = tables(spark, data_dir).survey_responses
    return s.select("response_id", "loaded_at", exact_yes_no_label(F.col(lab.name), lab.positive_level, cat.negative_level()).alias("label"))


LABEL_ENCODE_SQL = """
SELECT response_id, loaded_at,
       CASE WHEN heart_disease = 'Yes' THEN 1 WHEN heart_disease = 'No' THEN 0 END AS label
FROM survey_responses
"""


def null_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw table (NaN counts as missing for doubles)."""
    return profile.null_counts(tables(spark, data_dir).survey_responses)


SURVEY_COLUMNS_DOUBLE = ("bmi", "physical_health", "mental_health", "sleep_time")
_NUMERIC = SURVEY_COLUMNS_DOUBLE
SURVEY_COLUMNS_OTHER = (
    "response_id", "site_id", "collected_at", "loaded_at", "heart_disease", "smoking", "alcohol_drinking", "stroke",
    "diff_walking", "sex", "age_category", "race", "diabetic", "physical_activity", "gen_health", "asthma",
    "kidney_disease", "skin_cancer", "interviewer_note",
)
# Missing values per column of the raw table (NaN counts for doubles), as DuckDB SQL.
NULL_COUNT_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, (count(*) FILTER (WHERE {c} IS NULL OR isnan({c})))::BIGINT AS missing, count(*)::BIGINT AS rows FROM survey_responses" for c in SURVEY_COLUMNS_DOUBLE]
    + [f"SELECT '{c}' AS column_name, (count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS missing, count(*)::BIGINT AS rows FROM survey_responses" for c in SURVEY_COLUMNS_OTHER]
)


def label_prevalence_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive count and rate per site, plus an all-sites row with a null site."""
    cat = catalog(spark, data_dir)
    cur = respondents(spark, data_dir).select("site_id", label_column(cat).alias("label"))
    out = cur.rollup("site_id").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    return out.withColumn("prevalence", F.try_divide(F.col("positives").cast("double"), F.col("labelled")))


LABEL_PREVALENCE_BY_SITE_SQL = f"""
WITH cur AS ({CURRENT_RESPONDENTS_SQL}),
lab AS (SELECT site_id, {LABEL_SQL} AS label FROM cur)
SELECT site_id, count(*)::BIGINT AS respondents, count(label)::BIGINT AS labelled,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       CASE WHEN count(label) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS prevalence
FROM lab GROUP BY ROLLUP (site_id)
"""


def level_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw value of the label and categorical fields with its catalog level."""
    cat = catalog(spark, data_dir)
    return profile.level_frequencies(respondents(spark, data_dir), cat)


LABEL_AND_CATEGORICAL_FIELDS = (
    "heart_disease", "smoking", "alcohol_drinking", "stroke", "diff_walking", "sex", "age_category", "race",
    "diabetic", "physical_activity", "gen_health", "asthma", "kidney_disease", "skin_cancer",
)
# Raw values of the label and categorical fields with their catalog level, as DuckDB SQL.
LEVEL_FREQUENCY_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_RESPONDENTS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS field_name, {c} AS raw_value FROM cur" for c in LABEL_AND_CATEGORICAL_FIELDS)}),
lv AS (SELECT field_name, unnest(levels) AS level FROM field_catalog WHERE role IN ('label', 'categorical'))
SELECT l.field_name, l.raw_value, lv.level AS canonical_level, count(*)::BIGINT AS respondents
FROM long l LEFT JOIN lv ON l.field_name = lv.field_name
  AND lower(regexp_replace(l.raw_value, '^\\s+|\\s+$', '', 'g')) = lower(lv.level)
GROUP BY ALL
"""


def field_validation_report(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    """Clean, fixable, missing and invalid counts per catalog field.

    Respondents with an invalid value are written, with the offending fields, to a
    quarantine table below the shared folder.
    """
    cat = catalog(spark, data_dir)
    cur = respondents(spark, data_dir)
    if write_quarantine:
        profile.validation_quarantine(cur, cat).write.mode("overwrite").parquet(job_dir(spark, "field_validation_quarantine"))
    return profile.validation_report(cur, cat)


def _validation_sql_text(c: str) -> str:
    lv = f"(SELECT levels FROM field_catalog WHERE field_name = '{c}')"
    key = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    return (
        f"SELECT '{c}' AS field_name, "
        f"(count(*) FILTER (WHERE {c} IS NOT NULL AND list_contains({lv}, {c})))::BIGINT AS clean, "
        f"(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT list_contains({lv}, {c}) "
        f"AND list_contains(list_transform({lv}, lambda x: lower(x)), {key})))::BIGINT AS fixable, "
        f"(count(*) FILTER (WHERE {c} IS NULL))::BIGINT AS missing, "
        f"(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT list_contains(list_transform({lv}, lambda x: lower(x)), {key})))::BIGINT AS invalid "
        f"FROM cur"
    )


def _validation_sql_number(c: str) -> str:
    rng = (f"{c} BETWEEN (SELECT min_value FROM field_catalog WHERE field_name = '{c}') "
           f"AND (SELECT max_value FROM field_catalog WHERE field_name = '{c}')")
    return (
        f"SELECT '{c}' AS field_name, (count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND {rng}))::BIGINT AS clean, "
        f"0::BIGINT AS fixable, (count(*) FILTER (WHERE {c} IS NULL OR isnan({c})))::BIGINT AS missing, "
        f"(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND NOT ({rng})))::BIGINT AS invalid FROM cur"
    )


# Clean, fixable, missing and invalid counts per catalog field, as DuckDB SQL.
FIELD_VALIDATION_REPORT_SQL = (
    f"WITH cur AS ({CURRENT_RESPONDENTS_SQL}) "
    + " UNION ALL ".join([_validation_sql_text(c) for c in LABEL_AND_CATEGORICAL_FIELDS] + [_validation_sql_number(c) for c in _NUMERIC])
)


def numeric_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, population deviation, min and max of each valid numeric per class."""
    cat = catalog(spark, data_dir)
    cur = respondents(spark, data_dir).withColumn("label", label_column(cat)).where(F.col("label").isNotNull())
    long = profile.numeric_long(cur, cat, ["label"])
    v = F.when(F.col("valid"), F.col("value"))
    agg = long.groupBy("field_name", "label").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std_pop"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
    )
    grid = spark.createDataFrame([(f.name, lab) for f in cat.numeric for lab in (0, 1)], "field_name string, label int")
    out = grid.join(agg, ["field_name", "label"], "left")
    return out.select(
        "field_name", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"), F.when(F.col("n") > 0, F.col("std_pop")).alias("std_pop"),
        "min_value", "max_value",
    )


def _valid(c: str) -> str:
    return (f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} BETWEEN (SELECT min_value FROM field_catalog WHERE field_name = '{c}') "
            f"AND (SELECT max_value FROM field_catalog WHERE field_name = '{c}')")


# Per numeric field and class: n, mean, population deviation, min and max of valid values, as DuckDB SQL.
NUMERIC_SUMMARY_BY_LABEL_SQL = f"""
WITH cur AS ({CURRENT_RESPONDENTS_SQL}),
lab AS (SELECT *, {LABEL_SQL} AS label FROM cur WHERE {LABEL_SQL} IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS field_name, label, CASE WHEN {_valid(c)} THEN {c} END AS v FROM lab" for c in _NUMERIC)}),
grid AS (SELECT field_name, l.label FROM field_catalog, (VALUES (0), (1)) l(label) WHERE role = 'numeric')
SELECT g.field_name, g.label, count(v)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS std_pop, min(v) AS min_value, max(v) AS max_value
FROM grid g LEFT JOIN long ON g.field_name = long.field_name AND g.label = long.label
GROUP BY g.field_name, g.label
"""


def label_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rate per categorical field and catalog level, plus a null level for
    missing or invalid values; levels nobody chose still get a row."""
    cat = catalog(spark, data_dir)
    cur = respondents(spark, data_dir).withColumn("label", label_column(cat)).where(F.col("label").isNotNull())
    canon = cur.select("label", *[canonical_level(F.col(f.name), f.levels).alias(f.name) for f in cat.categorical])
    long = profile.categorical_long(canon, [f.name for f in cat.categorical], ["label"])
    agg = long.groupBy("field_name", F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("positives")
    )
    grid = spark.createDataFrame(
        [(f.name, lv) for f in cat.categorical for lv in (*f.levels, None)], "field_name string, level string"
    )
    # Null-safe equality on the level keeps the null-level row apart from real levels.
    out = grid.alias("g").join(agg.alias("a"), (F.col("g.field_name") == F.col("a.field_name")) & F.col("g.level").eqNullSafe(F.col("a.level")), "left")
    return out.select(
        F.col("g.field_name").alias("field_name"), F.col("g.level").alias("level"),
        F.coalesce(F.col("a.labelled"), F.lit(0)).cast("bigint").alias("labelled"),
        F.coalesce(F.col("a.positives"), F.lit(0)).cast("bigint").alias("positives"),
    ).withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("labelled")))


_CATEGORICAL = LABEL_AND_CATEGORICAL_FIELDS[1:]
# Outcome rate per categorical field and catalog level (null level: missing or invalid), as DuckDB SQL.
LABEL_RATE_BY_LEVEL_SQL = f"""
WITH cur AS ({CURRENT_RESPONDENTS_SQL}),
lab AS (SELECT *, {LABEL_SQL} AS label FROM cur WHERE {LABEL_SQL} IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS field_name, {c} AS raw, label FROM lab" for c in _CATEGORICAL)}),
lv AS (SELECT field_name, unnest(levels) AS level FROM field_catalog WHERE role = 'categorical'),
canon AS (SELECT l.field_name, lv.level, l.label FROM long l LEFT JOIN lv ON l.field_name = lv.field_name
          AND lower(regexp_replace(l.raw, '^\\s+|\\s+$', '', 'g')) = lower(lv.level)),
agg AS (SELECT field_name, level, count(*) AS labelled, sum(label) AS positives FROM canon GROUP BY ALL),
grid AS (SELECT field_name, level FROM lv UNION ALL SELECT field_name, NULL FROM field_catalog WHERE role = 'categorical')
SELECT g.field_name, g.level, coalesce(a.labelled, 0)::BIGINT AS labelled, coalesce(a.positives, 0)::BIGINT AS positives,
       a.positives::DOUBLE / a.labelled AS rate
FROM grid g LEFT JOIN agg a ON g.field_name = a.field_name AND g.level IS NOT DISTINCT FROM a.level
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: rows, respondents, exact repeat rows and re-sent respondents.

    A respondent is re-sent when it has more than one distinct ``loaded_at`` anywhere;
    it counts under every site where one of its versions names that site.
    """
    s = tables(spark, data_dir).survey_responses.select("site_id", "response_id", "loaded_at")
    pairs = s.groupBy("response_id", "loaded_at", "site_id").agg(F.count(F.lit(1)).alias("n"))
    versions = pairs.groupBy("response_id").agg(F.count(F.lit(1)).alias("versions"))
    per_resp = pairs.join(versions, "response_id").groupBy("site_id", "response_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("pairs"), F.max("versions").alias("versions")
    )
    return per_resp.groupBy("site_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("respondents"),
        (F.sum("rows") - F.sum("pairs")).cast("bigint").alias("repeat_rows"),
        F.count_if(F.col("versions") > 1).alias("resent_respondents"),
    )


DUPLICATE_ROWS_REPORT_SQL = """
WITH pairs AS (SELECT response_id, loaded_at, site_id, count(*) AS n FROM survey_responses GROUP BY ALL),
ver AS (SELECT response_id, count(*) AS versions FROM pairs GROUP BY response_id),
pr AS (SELECT site_id, p.response_id, sum(n) AS rows, count(*) AS pairs, max(versions) AS versions
       FROM pairs p JOIN ver v ON p.response_id = v.response_id GROUP BY site_id, p.response_id)
SELECT site_id, sum(rows)::BIGINT AS rows, count(*)::BIGINT AS respondents,
       (sum(rows) - sum(pairs))::BIGINT AS repeat_rows,
       (count(*) FILTER (WHERE versions > 1))::BIGINT AS resent_respondents
FROM pr GROUP BY site_id
"""


def _micros(c):
    return F.unix_micros(F.col(c).cast("timestamp"))


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per site and interview month: rows, rows loaded more than a week late, worst delay in hours."""
    s = tables(spark, data_dir).survey_responses.select("site_id", "collected_at", "loaded_at")
    delay = _micros("loaded_at") - _micros("collected_at")
    return (
        s.withColumn("month", F.trunc(F.to_date("collected_at"), "month"))
        .groupBy("site_id", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > F.lit(late_after_days * 86_400_000_000)).alias("late_rows"),
            (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT site_id, date_trunc('month', collected_at)::DATE AS month, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(collected_at) > 7 * 86400000000))::BIGINT AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(collected_at)) / 3600000000.0 AS max_delay_hours
FROM survey_responses GROUP BY ALL
"""


def feature_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature columns of the survey table: doubles are numeric, strings categorical;
    id, metadata, label and columns outside the catalog are left out."""
    cat = catalog(spark, data_dir)
    s = tables(spark, data_dir).survey_responses
    non_features = {f.name for f in cat.by_role("id", "meta", "label")}
    known = {f.name for f in cat.fields}
    rows = []
    for pos, f in enumerate(s.schema.fields):
        if f.name in non_features or f.name not in known:
            continue
        if isinstance(f.dataType, DoubleType):
            rows.append((f.name, "numeric", pos))
        elif isinstance(f.dataType, StringType):
            rows.append((f.name, "categorical", pos))
    return spark.createDataFrame(rows, "column_name string, role string, position int")


# Feature columns of the survey table by type, as DuckDB SQL over its schema.
FEATURE_COLUMNS_BY_TYPE_SQL = """
WITH cols AS (SELECT column_name, column_type, (row_number() OVER () - 1)::INT AS position FROM (DESCRIBE survey_responses))
SELECT column_name, CASE WHEN column_type = 'DOUBLE' THEN 'numeric' ELSE 'categorical' END AS role, position
FROM cols
WHERE column_type IN ('DOUBLE', 'VARCHAR')
  AND column_name IN (SELECT field_name FROM field_catalog WHERE role NOT IN ('id', 'meta', 'label'))
"""


def approx_distinct_respondents_by_site(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 5000) -> DataFrame:
    """Distinct respondents per site and month: a HyperLogLog++ sketch for large groups,
    an exact count for groups of at most ``exact_below`` rows (where one register
    collision would already cost several percent).  Never above the row count."""
    s = tables(spark, data_dir).survey_responses.select(
        "site_id", F.trunc(F.to_date("collected_at"), "month").alias("month"), "response_id"
    )
    agg = s.groupBy("site_id", "month").agg(
        F.approx_count_distinct("response_id", rsd).alias("approx"), F.count(F.lit(1)).alias("rows")
    )
    small = agg.where(F.col("rows") <= exact_below).select("site_id", "month")
    exact = s.join(small, ["site_id", "month"], "left_semi").groupBy("site_id", "month").agg(
        F.count_distinct("response_id").alias("exact")
    )
    out = agg.join(exact, ["site_id", "month"], "left")
    est = F.coalesce(F.col("exact"), F.least("approx", "rows"))
    return out.select("site_id", "month", est.cast("bigint").alias("approx_respondents"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 2000) -> DataFrame:
    """Approximate quartiles and 99th percentile of each valid numeric per site
    (mergeable sketches: partial aggregation on the map side, no sort)."""
    cat = catalog(spark, data_dir)
    long = profile.numeric_long(respondents(spark, data_dir), cat, ["site_id"]).where("valid")
    agg = long.groupBy("site_id", "field_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "site_id", "field_name", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )
