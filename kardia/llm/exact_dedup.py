"""Exact deduplication by distributed radix partitioning on the bytes of the texts.

Documents are split by successive runs of bytes, most significant first: by length and
the first bytes, then each group of two or more by the next bytes, and so on, with runs
that grow from round to round.  A document that is alone in its group is unique and
leaves; a group whose text has ended holds equal texts.  Bytes are compared themselves,
never a digest of them.

Each round counts the groups with partial aggregation and only then joins the counts to
the rows, so a text that fills a third of the table costs no task more than the others.
Only members of groups of two or more carry their remaining bytes into the next round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import stage, whole_text

# The characters that do not count when texts are compared: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
FIRST_RUN, GROWTH, LONGEST_RUN = 256, 16, 1 << 20


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): ``row``, ``doc_id``, ``n_points``,
    ``text_sha256``, ``text_key`` and ``group``.

    Rows have the same ``group`` exactly when their texts are equal without white space;
    it is null for texts that occur once.  ``row`` is unique, also among repeated rows.
    Null texts are empty, and empty texts are equal.
    """
    plain = F.encode(F.translate(whole_text("text"), WHITE_SPACE, ""), "UTF-8")
    rows = docs.select(
        "doc_id",
        F.length(whole_text("text")).cast("long").alias("n_points"),
        F.xxhash64(whole_text("text")).alias("text_key"),
        F.sha2(plain, 256).alias("text_sha256"),
        F.octet_length(plain).alias("group"),
        plain.alias("rest"),
    )
    done: DataFrame | None = None
    run = FIRST_RUN
    for number in count():
        split = rows.withColumn("head", F.expr(f"substring(rest, 1, {run})"))
        shared = stage(
            split.groupBy("group", "head").count().filter("count > 1")
            .select("group", "head", F.monotonically_increasing_id().alias("child")),
            "radix-groups",
        )
        split = split.join(shared, ["group", "head"], "left").withColumn(
            "rest", F.when(F.col("child").isNotNull() & (F.octet_length("rest") > run), F.expr(f"substring(rest, {run + 1})"))
        )
        # A text that has just ended keeps its group under the round's number, apart from later rounds.
        tag = F.struct(F.lit(number).alias("round"), F.col("child").alias("child"))
        table = split.withColumn("ended", F.when(F.col("child").isNotNull() & F.col("rest").isNull(), tag))
        if number == 0:
            table = table.withColumn("row", F.monotonically_increasing_id())
        columns = ["row", "doc_id", "n_points", "text_sha256", "text_key"]
        table = stage(table.select(*columns, F.col("child").alias("group"), "rest", "ended"), "radix-round")
        finished = table.filter("rest is null").select(*columns, F.col("ended").alias("group"))
        done = finished if done is None else done.unionByName(finished)
        rows = table.filter("rest is not null").drop("ended")
        if rows.isEmpty():
            return done
        run = min(run * GROWTH, LONGEST_RUN)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Of equal texts the one with the most code points stays, then the smallest doc_id (a
    row without an id last); of exact repeats of a row, any one.  Columns: doc_id, keep_id,
    group_size, kept, text_sha256, text_key.
    """
    rows = equal_text_groups(docs)
    best = F.min(F.struct((-F.col("n_points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = rows.filter("group is not null").groupBy("group").agg(F.count("*").alias("size"), best.alias("best"))
    alone = F.col("best").isNull()
    return rows.join(groups, "group", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256",
        "text_key",
    )
