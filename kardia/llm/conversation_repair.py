"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

``repair_conversations`` reports the faults of each conversation, finds the cheapest edits
that put its roles in order (see ``edit_paths``) and applies them.  Keeping a message is
free, a new role costs 2, a new empty message 2 and a deletion 3; blank and repeated
messages have to go, and a message that ends without a full stop, exclamation or question
mark costs 1 if it stays.

Odd input: null roles and texts read as one space.  Rows without a conversation id are one
conversation.  Messages come by turn, those without a turn first; of one turn, by role and
then in a fixed order.  Other columns are ignored.  No rows give no rows.

Messages are ordered and compared in many tasks.  Only one letter per message is brought
together to find the edits, as the edits of a conversation are one value anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.edit_paths import least_edits
from kardia.llm.ordering import join_equal, number_rows
from kardia.llm.staging import stage, start_python

BLANKS = " \t\n\x0b\x0c\r"
_BLOCK = 4096
_LETTERS_AT_ONCE = 1 << 17


def _messages(messages: DataFrame) -> DataFrame:
    """The columns used, without nulls, and 128 bits that stand for role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return messages.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("same_a"), F.xxhash64(text, F.lit(1), role).alias("same_b"),
    )


def _numbered(messages: DataFrame) -> DataFrame:
    """Every message's place, the first letter of its role (o: others) and its first fault."""
    spoken = F.rtrim(F.col("text"), F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    marks = messages.select(
        "conv_id", "turn", "role", "same_a", "same_b",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(spoken == "", "blank").when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    rows = number_rows(marks, ["conv_id"], ["turn", "role", "same_a", "same_b"], "place", "conversation-order")
    firsts = rows.groupBy("conv_id", "same_a", "same_b").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank")
    return join_equal(rows, firsts, ["conv_id", "place"], "left").select(
        "conv_id", "turn", "place", "same_a", "same_b", "initial",
        F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault"),
    )


def _joined(parts: str, field: str):
    return F.array_join(F.transform(F.sort_array(parts), lambda x: x[field]), "")


def _conversations(numbered: DataFrame) -> DataFrame:
    """Counts and the letters of each conversation, joined in blocks and then in whole."""
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    blocks = (
        numbered.groupBy("conv_id", F.floor(F.col("place") / _BLOCK).alias("block"))
        .agg(
            F.collect_list(F.struct("place", letter.alias("letter"), "initial", "turn")).alias("messages"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.min("turn").alias("low"), F.max("turn").alias("high"),
        )
        .select(
            "*", _joined("messages", "letter").alias("letters"), _joined("messages", "initial").alias("initials"),
            F.size(F.array_distinct(F.array_compact("messages.turn"))).alias("turns"),
        )
    )
    # Turns ascend from block to block, and one turn may reach into the next block.
    ends = F.sort_array(F.collect_list(F.struct("low", "high")))
    shared = F.aggregate(
        ends, F.struct(F.lit(None).cast("long").alias("at"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(
            F.coalesce(x["high"].cast("long"), a["at"]).alias("at"),
            (a["n"] + F.coalesce((x["low"] == a["at"]).cast("long"), F.lit(0))).alias("n"),
        ),
    )["n"]
    parts = F.collect_list(F.struct("block", "letters", "initials"))
    whole = blocks.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns") + shared, F.lit(0)).cast("long").alias("gaps"),
        parts.alias("parts"),
    )
    initials = _joined("parts", "initials")
    pairs = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    return whole.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", pairs.cast("long").alias("illegal"),
        _joined("parts", "letters").alias("letters"),
    )


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, letters) to (conv_id, step, place, cost, edits, made); long conversations give several rows."""

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        steps, places, rows = {}, {}, []
        for i, edits, made, cost in least_edits(table["letters"].to_pylist()):
            step, place = steps.get(i, 0), places.get(i, 0)
            rows.append((i, step, place, cost, edits, made))
            steps[i], places[i] = step + len(edits), place + len(edits) - edits.count("I")
        index, *columns = zip(*rows, strict=True)
        ids = table["conv_id"].take(pa.array(index)).combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [ids, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            ["conv_id", "step", "place", "cost", "edits", "made"],
        )

    held, letters = [], 0
    for batch in batches:
        held.append(batch)
        letters += batch.column("letters").nbytes
        if letters > _LETTERS_AT_ONCE * 4:
            yield solve(held)
            held, letters = [], 0
    if sum(b.num_rows for b in held):
        yield solve(held)


def _list_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit that leaves a message: its step, the place of the message (null: new) and its role."""
    for batch in batches:
        edits = [e.encode() for e in batch.column("edits").to_pylist()]
        sizes = np.array([len(e) for e in edits])
        letters = np.frombuffer(b"".join(edits), np.uint8)
        made = np.frombuffer("".join(batch.column("made").to_pylist()).encode(), np.uint8)
        row = np.repeat(np.arange(len(edits)), sizes)
        begins = np.cumsum(sizes) - sizes
        old = (letters != ord("I")).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(old)])
        step = np.arange(len(letters)) - begins[row] + batch.column("step").to_numpy()[row]
        place = before[:-1] - before[begins][row] + batch.column("place").to_numpy()[row]
        stays = letters != ord("D")
        role = np.where(letters == ord("K"), ord("k"), made)[stays]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(row[stays])),
                pa.array(step[stays]),
                pa.array(place[stays], mask=old[stays] == 0),
                pa.array(role.astype(np.int32)),
            ],
            ["conv_id", "step", "place", "role_code"],
        )


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report and the repaired messages of ``messages`` (conv_id, turn, role, text).

    The report has a row per conversation: conv_id, gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated (messages whose first fault it is),
    illegal (neighbours that are not system-user, user-assistant or assistant-user), cost,
    and audit (the edits in order: Keep, Rerole, Delete, Insert; of the cheapest, the
    alphabetically least).  The repaired messages have conv_id, step, role and text, where
    step orders a conversation and has gaps where messages were deleted.
    """
    spark = messages.sparkSession
    start_python(spark)
    id_type = messages.schema["conv_id"].dataType.simpleString()
    rows = _messages(messages)
    numbered = stage(_numbered(rows), "conversation-faults")
    found = stage(_conversations(numbered), "conversation-letters")
    edits = stage(
        found.select("conv_id", "letters").mapInArrow(
            _find_edits, f"conv_id {id_type}, step long, place long, cost long, edits string, made string"
        ),
        "conversation-edits",
    )
    audits = edits.groupBy("conv_id").agg(
        F.max("cost").alias("cost"), F.collect_list(F.struct("step", "edits")).alias("parts")
    )
    report = join_equal(found, audits, ["conv_id"]).select(
        *[c for c in found.columns if c != "letters"], "cost", _joined("parts", "edits").alias("audit")
    )
    steps = edits.drop("cost").mapInArrow(_list_steps, f"conv_id {id_type}, step long, place long, role_code int")
    wanted = numbered.select("conv_id", "place", "same_a", "same_b")
    left = join_equal(steps, wanted, ["conv_id", "place"], "left").drop("place")
    new_role = F.when(F.col("role_code") == ord("u"), "user").when(F.col("role_code") == ord("a"), "assistant")
    # A repeated message is deleted, so at most one message of a role and text stays in a conversation.
    old = join_equal(rows, left.filter("same_a is not null"), ["conv_id", "same_a", "same_b"])
    repaired = old.select("conv_id", "step", F.coalesce(new_role, "role").alias("role"), "text").unionByName(
        left.filter("same_a is null").select("conv_id", "step", new_role.alias("role"), F.lit("").alias("text"))
    )
    return report, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, last, digest = None, None, None
    for batch in batches:
        ids, digests = [], []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "step", "line")]
        for conv, step, line in zip(*columns, strict=True):
            if digest is None or conv != now:
                if digest is not None:
                    ids.append(now)
                    digests.append(digest.hexdigest())
                now, last, digest = conv, step, hashlib.sha256(line.encode())
            elif step != last:
                last = step
                digest.update(b"\n")
                digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], batch.column("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the hexadecimal SHA-256 of its lines ``role:text``, joined by line feeds.

    Conversations stream past one after the other, so a long one needs no more memory.
    """
    start_python(repaired.sparkSession)
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        _digest, f"conv_id {id_type}, sha256 string"
    )
