"""Secrets in texts: known forms of keys, and values that look chosen to be hard to guess.

Three patterns find assignments of long values, access keys and hexadecimal strings.
Besides, whatever stands where a credential belongs (after "password:", "api key =",
"Bearer" and the like) is judged by its guess cost (see ``guess_cost``): random strings and
good passwords cost many guesses, while placeholders, ordinary words, dates and keyboard
walks cost few.  How common a word is, is counted over all texts given.

Odd input: null texts read as empty and have no spans.  Every row, also a repeated one, gets
its own spans.  Positions count code points, and ends are exclusive.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StringType

from kardia.llm.guess_cost import LONGEST_WORD, SHORTEST_WORD, guess_bits, possible_words
from kardia.llm.staging import stage, start_python, whole_text

# Spans of equal start come in this order.
KINDS = ("assign", "access", "hex", "guess")
# Pattern of each kind, the group whose length counts, and its least length.
PATTERNS = (
    (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    (r"AKIA[A-Z0-9]+", 0, 18),
    # Runs shorter than 16 don't count and can't overlap longer ones.
    (r"[0-9a-f]{16,}", 0, 16),
)
CREDENTIAL = re.compile(
    r"""(?ai)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[\x20_-]?key)"""
    r"""["'`]?\x20*(?:[:=]+>?|\x20is\x20)\x20*["'`]?([^\s"'`<>,;]+)|bearer\x20+([^\s"'`<>,;]+)"""
)
# From this many bits on a value counts as a secret.
SECRET_BITS = 50.0

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_VALUE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])


@arrow_udf(from_arrow_type(pa.struct([("spans", pa.list_(_SPAN)), ("values", pa.list_(_VALUE))])))
def _scan(texts: pa.Array) -> pa.Array:
    """Spans of the known forms, and what stands where a credential belongs."""
    patterns = [(re.compile(p), group, least) for p, group, least in PATTERNS]
    spans, values = [], []
    for text in texts.to_pylist():
        spans.append([
            {"start": m.start(), "kind": kind, "end": m.end()}
            for kind, (pattern, group, least) in enumerate(patterns)
            for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least
        ])
        values.append([
            {"start": m.start(m.lastindex), "end": m.end(m.lastindex), "value": m[m.lastindex]}
            for m in CREDENTIAL.finditer(text)
        ])
    return pa.StructArray.from_arrays(
        [pa.array(spans, pa.list_(_SPAN)), pa.array(values, pa.list_(_VALUE))], ["spans", "values"]
    )


@pandas_udf(ArrayType(StringType()))
def _possible_words(values: pd.Series) -> pd.Series:
    return values.map(lambda v: sorted(possible_words(v)))


@pandas_udf(DoubleType())
def _guess_bits(values: pd.Series, words: pd.Series, totals: pd.Series) -> pd.Series:
    known = [{w["word"]: w["times"] for w in (row if row is not None else ())} for row in words]
    return pd.Series([guess_bits(*row) for row in zip(values, known, totals, strict=True)], dtype="float64")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each run of 3 to 32 letters A to Z occurs in ``text``, in lower case."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    return words.filter(F.length("word").between(SHORTEST_WORD, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("times"))


def _hard_values(values: DataFrame, texts: DataFrame) -> DataFrame:
    """The keys of the values that cost at least SECRET_BITS to guess."""
    counts = stage(word_counts(texts), "secret-words")
    total = counts.agg(F.sum("times")).first()[0] or 0
    distinct = values.groupBy("value_key").agg(F.first("value").alias("value"))
    parts = distinct.select("value_key", F.explode(_possible_words("value")).alias("word"))
    known = parts.join(counts, "word").groupBy("value_key").agg(F.collect_list(F.struct("word", "times")).alias("words"))
    bits = _guess_bits("value", "words", F.lit(total).cast("long"))
    return distinct.join(known, "value_key", "left").filter(bits >= SECRET_BITS).select("value_key")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` in place of ``text``: an array of (start, kind, end), by start
    and then by kind in the order of KINDS."""
    start_python(docs.sparkSession)
    texts = docs.select(whole_text("text").alias("text"))
    found = stage(
        docs.withColumn("__found", _scan(whole_text("text"))).drop("text").withColumn("__row", F.monotonically_increasing_id()),
        "secret-spans",
    )
    values = found.select("__row", F.explode("__found.values").alias("v")).select(
        "__row", "v.*", F.sha2("v.value", 256).alias("value_key")
    )
    hard = values.join(_hard_values(values, texts), "value_key").groupBy("__row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("__guess")
    )
    spans = F.array_sort(F.concat("__found.spans", F.coalesce("__guess", F.array())))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), names[s["kind"]].alias("kind"), s["end"].alias("end")))
    return found.join(hard, "__row", "left").select(*[c for c in docs.columns if c not in ("text", "secrets")], named.alias("secrets"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
