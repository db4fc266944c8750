"""Small document tables made up for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=1):
    """A documents table with one row per text, ids counting up."""
    rows = [(first_id + i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark):
    """Invented rows with nulls everywhere, repeated rows, no text and a very long text."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (None, None, None, None, None), (None, None, None, None, None), (None, "no id here", "en", None, 3),
        (7, "", None, "a", 0), (8, None, "de", "a", None), (9, " \t\n ", "de", "b", 4),
        (10, "Same row twice over", "en", "a", 19), (10, "Same row twice over", "en", "a", 19),
        (10, "Same id, other text", "en", "a", 19), (11, long, "en", "a", len(long)), (12, long, "en", "b", len(long)),
        (-5, "naïve café ß 日本語 \U0001f600   x", "fr", "b", 1),
    ]
    return spark.createDataFrame(rows, DOCS)


def sentences(seed, n, words=40):
    """``n`` made-up sentences."""
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(400)}" for _ in range(words)) for _ in range(n)]
