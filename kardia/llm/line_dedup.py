"""Removal of passages that documents share, by overlapping windows of three lines.

Every three consecutive lines of a document form a window; long lines count as several, cut
to about the length of a sentence.  A window that occurs anywhere before (in an earlier
document, or further up in the same one) is a repetition, and what repeated windows cover is
removed.  A document too short for a window is one by itself, so its copies go as well; only
texts of one or two words always stay.

Where a long line is cut depends only on the characters around the cut.  So a passage is cut
alike wherever it stands, also in the middle of a line.  Lines are compared without the white
space around them; blank lines are passed over, and go when they lie inside a removed passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import stage, start_python, text_key

WINDOW = 3
# Parts of a line are longer than REACH characters, and about twice as long; a power of two.
REACH = 32
_CONTEXT, _SEGMENT = 8, 1 << 20
_BLANKS = np.array([ord(c) for c in " \t\r\f\v\u00a0\u3000"], np.uint32)
_SENTENCE_ENDS = np.array([ord(c) for c in ".!?\u2026\u3002\uff01\uff1f"], np.uint32)


class Unit(NamedTuple):
    """A line or a part of one: the number of the line, and the place in it."""

    line: int
    start: int
    end: int


def _windowed(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every ``length`` values in a row, a power of two."""
    step = 1
    while step < length:
        values = combine(values[:-step], values[step:], step)
        step *= 2
    return values


def _cuts(text: str) -> np.ndarray:
    """The places in ``text`` after which a unit ends: line ends, and cuts in long lines.

    Every place has a rank by the characters before it, with ends of sentences first and ends of
    words next.  A cut is a place that ranks before all others within ``REACH``.
    """
    found = []
    for start in range(0, len(text), _SEGMENT):
        before = "\n" * max(REACH + _CONTEXT - start, 0) + text[max(start - REACH - _CONTEXT, 0) : start]
        after = text[start + _SEGMENT : start + _SEGMENT + REACH + 1]
        piece = before + text[start : start + _SEGMENT] + after + "\n" * (REACH + 1 - len(after))
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        rank = _windowed(codes * np.uint32(0x9E3779B1), _CONTEXT, lambda a, b, step: (a ^ a >> np.uint32(15)) * np.uint32(0x85EBCA6B + 2 * step) + b)
        rank = (rank ^ rank >> np.uint32(16)) * np.uint32(0xC2B2AE35) >> np.uint32(2) | np.uint32(1)
        codes = codes[_CONTEXT - 1 :]
        blank = np.isin(codes, _BLANKS)
        word_end = np.append(blank[:-1] & ~blank[1:], False)
        ends = np.isin(codes, _SENTENCE_ENDS)
        sentence_end = word_end & np.insert(ends[:-1], 0, False) | ends & (codes > 0x3000)
        rank += np.where(sentence_end, 0, np.where(word_end, 1 << 30, 1 << 31)).astype(np.uint32)
        rank[codes == 10] = 0
        least = _windowed(rank, REACH, lambda a, b, step: np.minimum(a, b))
        size = min(_SEGMENT, len(text) - start)
        own = rank[REACH + 1 : REACH + 1 + size]
        cut = (own < least[1 : 1 + size]) & (own <= least[REACH + 2 : REACH + 2 + size]) | (own == 0)
        found.append(np.flatnonzero(cut) + start)
    return np.concatenate(found) if found else np.empty(0, np.int64)


def _units(text: str | None) -> tuple[list[str], list[Unit], list[str]]:
    """All lines, and the units of those that are not blank, with their contents."""
    lines = (text or "").split("\n")
    filled = [(i, s, len(line) - len(line.lstrip())) for i, line in enumerate(lines) if (s := line.strip())]
    joined = "".join([s + "\n" for _, s, _ in filled])
    units, contents, at, begin, last = [], [], 0, 0, 0
    for cut in _cuts(joined).tolist():
        number, content, indent = filled[at]
        units.append(Unit(number, indent + last - begin, indent + min(cut + 1 - begin, len(content))))
        contents.append(joined[last : cut + 1].strip())
        last = cut + 1
        if last - begin > len(content):
            at, begin = at + 1, last
    return lines, units, contents


def window_digests(text: str | None) -> list[bytes]:
    """A 128-bit digest of each window, in order; none for texts of under three words."""
    content = _units(text)[2]
    if len(content) < WINDOW and len(" ".join(content).split()) < WINDOW:
        return []
    return [
        xxhash.xxh3_128_digest("\n".join(content[i : i + WINDOW]).encode("utf-8", "surrogatepass"))
        for i in range(max(len(content) - WINDOW, 0) + 1)
    ]


def remove_windows(text: str, repeated: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without what the repeated windows cover, and how many lines lost all or a part.

    ``repeated``: the place of each window, and where the same window stands first in this
    document, or -1; what that first occurrence covers stays.
    """
    lines, units, _ = _units(text)
    gone: set[int] = set()
    touched: set[int] = set()
    for place, first in sorted(repeated):
        begin, end = max(place, first + WINDOW if first >= 0 else 0), min(place + WINDOW, len(units))
        if begin < end:
            gone.update(range(begin, end))
            touched.update(range(units[begin].line, units[end - 1].line + 1))
    left: dict[int, str] = {}
    for i, unit in enumerate(units):
        if unit.line in touched and i not in gone:
            left[unit.line] = left.get(unit.line, "") + lines[unit.line][unit.start : unit.end]
    kept = [left[i].rstrip() if i in left else line for i, line in enumerate(lines) if i in left or i not in touched]
    return "\n".join(kept), len(touched)


def _hashed_windows(texts: pd.Series) -> pd.DataFrame:
    """The two halves of the digest of each window, as lists of 64-bit numbers."""
    halves = [np.frombuffer(b"".join(window_digests(text)), np.int64).reshape(-1, 2) for text in texts]
    return pd.DataFrame({"window": [h[:, 0] for h in halves], "rest": [h[:, 1] for h in halves]})


def _repeated_windows(keyed: DataFrame) -> DataFrame:
    """The windows of ``keyed`` (__id, __key, text) that are not the first of their kind: __id, __key,
    and ``__repeated``, a list of (place, own); own: the place of the first one in this document, or -1.

    Most windows stand only once.  Half a digest is enough to put nearly all of these aside, so
    only the others are grouped with their documents and by the whole digest.
    """
    hashed = F.pandas_udf(_hashed_windows, "window array<long>, rest array<long>")
    windows = stage(keyed.select("__id", "__key", hashed("text").alias("__w")), "line-windows")
    often = windows.select(F.explode("__w.window").alias("window")).groupBy("window").count().filter("count > 1")
    each = windows.select("__id", "__key", F.posexplode(F.arrays_zip("__w.window", "__w.rest")).alias("place", "w"))
    each = each.select("__id", "__key", "place", "w.window", "w.rest")
    shared = stage(each.join(often.select("window"), "window", "left_semi"), "line-windows-shared")

    at = F.struct(F.col("__id").isNull().alias("no_id"), "__id", "__key", "place")
    known = shared.groupBy("window", "rest").agg(F.count("*").alias("times"), F.min(at).alias("first")).filter("times > 1")
    same = F.col("__id").eqNullSafe(F.col("first.__id")) & (F.col("__key") == F.col("first.__key"))
    return (
        shared.join(known, ["window", "rest"])
        .withColumn("own", F.when(same, F.col("first.place")).otherwise(-1))
        .filter("own != place")
        .groupBy("__id", "__key")
        .agg(F.collect_set(F.struct("place", "own")).alias("__repeated"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, more) with repeated passages removed from ``text`` and the
    number of lines that went or lost a part as ``lines_removed``, in place of any such column.

    Documents are ordered by doc_id, those without one last.  Rows that are equal in
    doc_id and text are one document, and are treated alike.  Null texts stay null.
    """
    start_python(docs.sparkSession)
    repeated = _repeated_windows(docs.select(F.col("doc_id").alias("__id"), text_key("text").alias("__key"), "text"))

    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in batches:
            rows = [
                (t, 0) if t is None or r is None else remove_windows(t, [(w["place"], w["own"]) for w in r])
                for t, r in zip(texts, repeats, strict=True)
            ]
            yield pd.DataFrame(rows, columns=["text", "lines_removed"])

    cleaned = F.pandas_udf(clean, "text string, lines_removed int")
    on = docs["doc_id"].eqNullSafe(repeated["__id"]) & (text_key("text") == repeated["__key"])
    joined = docs.join(repeated, on, "left").withColumn("__clean", cleaned("text", "__repeated"))
    columns = [
        F.col("__clean.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"
    ]
    return joined.select(*columns, "__clean.lines_removed")
