"""Best-fit packing of tokenised documents into fixed-size training sequences.

Only the lengths of the pieces matter for the plan, and there are no more different
lengths than tokens in a sequence.  So the plan is made from the count of pieces per
length, a table of bounded size, in two steps:

1. Large items, above a third of the capacity, share a sequence with at most one other
   large item: from the longest down, each is matched with the longest one that fits.
2. Smaller items, from the longest down, go where they leave the least room.

Equal sequences are planned together as one group, however many there are.  Spark then
numbers the pieces of each length and looks every piece's place up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kardia.llm.staging import stage, start_python
from kardia.llm.token_ids import text_encoder

# Pieces of one length are numbered within this many hash buckets, then offset by bucket.
RANK_BUCKETS = 256


@dataclass
class Run:
    """Pieces ``first`` to ``first + count - 1`` of a length: ``each`` of them one after
    the other in every sequence from ``sequence`` on, starting at ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go; ``counts`` gives the number of pieces by length."""
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    free: dict[int, list[tuple[int, int]]] = {}  # room left: groups of sequences (first, how many)
    rooms: list[int] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, used[length], count, sequence, each, offset))
        used[length] += count
        left[length] -= count

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        # The longest partner that still fits; with only one piece left, not the piece itself.
        at = bisect_left(large, capacity - length + 1) - 1
        if at >= 0 and large[at] == length and left[length] < 2:
            at -= 1
        if at < 0:
            many = left[length]
            put(length, many, sequences, 1, 0)
            room = capacity - length
        elif (other := large[at]) == length:
            many = left[length] // 2
            put(length, 2 * many, sequences, 2, 0)
            room = capacity - 2 * length
        else:
            many = min(left[length], left[other])
            put(length, many, sequences, 1, 0)
            put(other, many, sequences, 1, length)
            room = capacity - length - other
        leave(room, sequences, many)
        sequences += many
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left[length] // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            room = rooms[at]
            first, many = free[room].pop()
            if not free[room]:
                del free[room], rooms[at]
            each = min(room // length, left[length])
            full = min(many, left[length] // each)
            put(length, full * each, first, each, capacity - room)
            leave(room - each * length, first, full)
            leave(room, first + full, many - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, piece, length, more) with ``sequence_id`` and ``offset``.

    Every piece has 1 to ``capacity`` tokens.  Sequences have no gap, and their ids are
    gapless from 0.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int"))
    before = Window.partitionBy("__length").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(F.col("length").alias("__length"), F.col("__bucket").alias("__of")).count()
    starts = sizes.select("__length", "__of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    # At most one row per length.
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = plan_sequences(counts, capacity)
    plan.sort(key=lambda r: (r.length, r.first))
    fields = np.array([(r.length, r.first, r.sequence, r.each, r.offset) for r in plan], np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast((fields, np.searchsorted(fields[:, 0], np.arange(capacity + 2))))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, begins = shared.value
        sizes, ranks = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            own = sizes == size
            begin, end = begins[size], begins[size + 1]
            at[own] = begin + np.searchsorted(runs[begin:end, 1], ranks[own], side="right") - 1
        _, first, sequence, each, offset = runs[at].T
        nth = ranks - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * sizes})

    find = F.pandas_udf(place, "sequence_id long, offset long")
    within = Window.partitionBy("length", "__bucket").orderBy("doc_id", "piece")
    numbered = bucketed.withColumn("__place", F.row_number().over(within) - 1)
    on = (numbered["length"] == starts["__length"]) & (numbered["__bucket"] == starts["__of"])
    placed = numbered.join(starts, on).withColumn("__at", find(F.col("length"), F.col("__start") + F.col("__place")))
    return placed.select(*pieces.columns, "__at.sequence_id", "__at.offset")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The documents' token ids, ``end_id`` appended, cut into pieces of at most ``capacity``.

    Only documents that are too long are cut; their first piece is the shorter one.
    Columns: doc_id, piece, start, length and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers).  Null texts are empty: the end id alone.
    """
    spark = docs.sparkSession
    start_python(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    pieces = texts.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens:
    the columns of ``token_pieces`` with each piece's sequence_id and offset."""
    return pack_pieces(stage(token_pieces(docs, vocabulary, capacity, end_id), "token-pieces"), capacity)
