from kardia.llm import line_dedup
from kardia.llm.line_dedup import remove_repeated_lines
from tests.llm.helpers import documents, odd_documents, sentences


def cleaned(df):
    return {(r.doc_id, r.lines_removed): r.text for r in remove_repeated_lines(df).collect()}


def test_later_occurrences_go_and_the_first_stays(spark):
    passage = "one line\ntwo lines\nthree lines\nfour lines"
    texts = [
        f"start\n{passage}\nend", f"other\n  one line\ntwo lines \n\nthree lines\nfour lines\nmore", "one line\ntwo lines\nnot three",
        "x\none line\nx", passage,
    ]
    found = cleaned(documents(spark, texts))
    assert found == {(1, 0): texts[0], (2, 5): "other\nmore", (3, 0): texts[2], (4, 0): texts[3], (5, 4): ""}


def test_repetition_inside_a_document_leaves_one_occurrence(spark):
    found = cleaned(documents(spark, ["\n".join(["same"] * 10), "a\nb\nc\nq\na\nb\nc"]))
    assert found == {(1, 7): "same\nsame\nsame", (2, 3): "a\nb\nc\nq"}


def test_equals_a_direct_count_of_windows(spark):
    import random

    draw = random.Random(5)
    texts = ["\n".join(draw.choice("abcd") for _ in range(draw.randrange(12))) for _ in range(150)]
    first, expected = {}, {}
    for doc, text in enumerate(texts, 1):
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - 2):
            key = tuple(lines[i : i + 3])
            known = first.setdefault(key, (doc, i))
            if known != (doc, i):
                gone |= set(range(max(i, known[1] + 3) if known[0] == doc else i, i + 3))
        expected[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()} == expected


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]

    def as_text(rows):
        return sorted(str((r.doc_id, r.text)) for r in rows)

    # Documents 11 and 12 are the same long line of 977 words over and over; nothing else is repeated.
    long = {r.doc_id: r.text for r in found.filter("doc_id in (11, 12)").collect()}
    assert long[11].startswith(" ".join(f"word{i}" for i in range(977))) and len(long[11].split()) < 1100
    assert long[12] == ""
    others = "doc_id is null or doc_id not in (11, 12)"
    assert as_text(found.filter(others).collect()) == as_text(docs.filter(others).collect())
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_passages_inside_long_lines_and_whole_short_documents_go(spark):
    own, passage, other = (" ".join(sentences(seed, 3)) for seed in (1, 2, 3))
    short = "A made-up notice of one line."
    texts = [f"{own} {passage} {other}", passage, f"{other[:300]} new words {passage}\nlast line", short, short, "Yes", "Yes"]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found[1] == texts[0]
    assert len(found[2]) < len(passage) / 3  # only its edges can be cut differently
    assert "new words" in found[3] and found[3].endswith("\nlast line") and len(found[3]) < len(texts[2]) / 2
    assert [found[i] for i in (4, 5, 6, 7)] == [short, "", "Yes", "Yes"]


def test_long_lines_are_cut_alike_in_segments_and_other_scripts(monkeypatch):
    text = " ".join(sentences(4, 50)) + "".join(chr(0x4E00 + i * i % 5000) for i in range(2000))
    cuts = line_dedup._cuts(text).tolist()
    assert len([c for c in cuts if c > len(text) - 2000]) > 15
    monkeypatch.setattr(line_dedup, "_SEGMENT", 100)
    assert line_dedup._cuts(text).tolist() == cuts


def test_columns_named_like_the_results_keep_their_values_or_are_replaced(spark):
    docs = documents(spark, ["a b c\nd\ne", "a b c\nd\ne"]).selectExpr("*", "'mine' AS text_key", "7 AS window", "-1 AS lines_removed")
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    rows = sorted((r.doc_id, r.text, r.text_key, r.window, r.lines_removed) for r in found.collect())
    assert rows == [(1, "a b c\nd\ne", "mine", 7, 0), (2, "", "mine", 7, 3)]
