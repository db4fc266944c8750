"""Benchmark passages in documents, also when a few characters were changed.

An item may differ from its passage by a number of edits that grows with its length, the
budget.  Cut into one piece more than that, at least one piece is unchanged in any such
passage (pigeonhole).  One automaton finds the exact pieces of all items in a single run
over a text; around each hit, Myers' bit-parallel algorithm computes the edit distance of
the whole item to the text.  Texts are compared in lower case with single spaces.

Items are taken in blocks of bounded size, each against all documents, so a benchmark of
any size is searched whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kardia.llm.staging import start_python, whole_text

# Edits allowed per character of an item, and the shortest item that counts as evidence.
EDITS_PER_CHARACTER, SHORTEST_ITEM = 0.06, 25
BLOCK_CHARACTERS = 1_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(item: str, rate: float = EDITS_PER_CHARACTER) -> int:
    return int(len(item) * rate)


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """The least edits from ``item`` to a part of ``text``, and where that part ends; None
    beyond the budget.  Each text character costs a few operations on numbers of one bit
    per item character."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = None
    for end, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        if score <= budget and (best is None or score < best[0]):
            best = score, end
    return best


class ItemIndex:
    """The pieces of a block of items in one automaton."""

    def __init__(self, items: list[str], rate: float = EDITS_PER_CHARACTER) -> None:
        import ahocorasick

        self.items = items
        self.budgets = [edit_budget(i, rate) for i in items]
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, item in enumerate(items):
            for offset, piece in pieces(item, self.budgets[number]):
                found[piece].append((number, offset))
        self._automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self._automaton.add_word(piece, (len(piece), places))
        if found:
            self._automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that ``text`` holds, with the edits of their best passage."""
        best: dict[int, int] = {}
        seen: dict[int, tuple[int, int]] = {}  # the part of the text that an item was last compared with
        for end, (length, places) in self._automaton.iter(text) if self.items else ():
            for number, offset in places:
                item, budget = self.items[number], self.budgets[number]
                start = end + 1 - length - offset
                low, high = seen.get(number, (0, -1))
                if best.get(number) == 0 or (low <= max(0, start - budget) and start + len(item) + budget <= high):
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[number] = 0
                    continue
                low, high = seen[number] = max(0, start - 2 * budget), start + len(item) + 2 * budget
                match = best_match(item, text[low:high], budget)
                if match:
                    best[number] = min(match[0], best.get(number, budget))
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item that it holds: doc_id, text_key, item_id, edits.

    Items with equal text count as the one with the smallest item_id.  Null and empty texts
    hold nothing, and items of under 25 characters are too short to be evidence.  Exact
    repeats of a row give repeated results.
    """
    spark = docs.sparkSession
    start_python(spark)
    # A block holds whole items; the hash of the text spreads them evenly.
    items = benchmark.groupBy(F.trim(F.regexp_replace(F.lower(whole_text("text")), r"\s+", " ")).alias("text")).agg(
        F.min("item_id").alias("item_id")
    ).filter(F.length("text") >= SHORTEST_ITEM)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARACTERS) or 1
    texts = docs.select("doc_id", F.xxhash64(whole_text("text")).alias("text_key"), "text")
    schema = "doc_id string, text_key long, item_id string, edits int"
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(str(r.item_id), plain(r.text)) for r in rows])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = ItemIndex([text for _, text in shared.value])
            names = [name for name, _ in shared.value]
            for batch in batches:
                out = [
                    (doc_id, key, names[number], edits)
                    for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True)
                    for number, edits in index.find(plain(text)).items()
                ]
                yield pd.DataFrame(out, columns=["doc_id", "text_key", "item_id", "edits"])

        part = texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    types = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    return found.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})
