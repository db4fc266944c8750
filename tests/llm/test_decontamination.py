import random

from kardia.llm import decontamination
from kardia.llm.decontamination import ItemIndex, best_match, edit_budget, find_benchmark_items, pieces
from tests.llm.helpers import documents, odd_documents, sentences


def distance_to_any_part(item, text):
    """Edit distance of ``item`` to its nearest part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    draw = random.Random(2)
    for _ in range(300):
        item = "".join(draw.choice("abc") for _ in range(draw.randrange(1, 20)))
        text = "".join(draw.choice("abc") for _ in range(draw.randrange(0, 40)))
        found = best_match(item, text, len(item))
        assert (found[0] if found else len(item)) == distance_to_any_part(item, text)


def test_pieces_cover_the_item():
    assert "".join(p for _, p in pieces("abcdefghij", 3)) == "abcdefghij"
    assert len(pieces("abcdefghij", 3)) == 4


def edited(draw, text, edits):
    for _ in range(edits):
        i = draw.randrange(len(text))
        text = draw.choice([text[:i] + "#" + text[i:], text[:i] + text[i + 1 :], text[:i] + "#" + text[i + 1 :]])
    return text


def test_passages_within_the_budget_are_found_and_no_others(spark, monkeypatch):
    draw = random.Random(4)
    items = sentences(8, 12, words=30)
    texts, noise = [], sentences(9, 60, words=50)
    for i, around in enumerate(noise):
        item = items[i % 12]
        part = edited(draw, item, draw.choice([0, 1, edit_budget(item), 3 * edit_budget(item)]))
        texts.append(f"{around}\n{part.upper().replace(' ', '  ')} {around}" if i % 4 else around)
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, ""), (97, "w1 w2"), (50, items[0])], "item_id int, text string")
    expected = {
        (doc, number): found
        for doc, text in enumerate(texts, 1)
        for number, item in enumerate(items)
        if (found := distance_to_any_part(item, " ".join(text.lower().split()))) <= edit_budget(item)
    }
    assert 20 < len(expected) < 60
    for block in (1_000_000, 900):  # all items at once, and several blocks
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
        rows = find_benchmark_items(documents(spark, texts), benchmark).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in rows} == expected


def test_items_with_repeated_phrases_are_found():
    """A piece of such an item also occurs elsewhere in it, so its hits suggest several places."""
    draw = random.Random(11)
    for _ in range(400):
        words = ["".join(draw.choice("ab") for _ in range(draw.randrange(3, 9))) for _ in range(3)]
        item = " ".join(draw.choice(words) for _ in range(18))
        text = f"{draw.choice(words)} zz {edited(draw, item, edit_budget(item))} zz {item[: draw.randrange(40)]}"
        found, least = ItemIndex([item]).find(text).get(0), distance_to_any_part(item, text)
        assert found == (least if least <= edit_budget(item) else None), (item, text)


def test_odd_rows_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "word5 word6 word7 word8 word9 word10")], "item_id long, text string")
    assert {r.doc_id for r in find_benchmark_items(odd_documents(spark), benchmark).collect()} == {11, 12}
    assert find_benchmark_items(documents(spark, []), benchmark).count() == 0
    assert find_benchmark_items(odd_documents(spark), benchmark.limit(0)).count() == 0
