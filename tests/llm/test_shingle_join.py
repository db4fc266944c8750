import random

import pytest

from kardia.llm import shingle_join
from kardia.llm.components import connected_components
from kardia.llm.shingle_join import similar_documents
from tests.llm.helpers import documents, odd_documents


def direct(rows, words, percent):
    """doc_id: (set size, smallest linked doc_id), comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        n = min(words, len(w))
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    least = {d: d for d in sets}
    ids, changed = sorted(sets), True
    links = [
        (a, b) for i, a in enumerate(ids) for b in ids[i + 1 :]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {d: (len(sets[d]), least[d]) for d in ids}


def texts(seed):
    """Made-up documents: copies with a few words changed, in chains, with shared passages."""
    draw = random.Random(seed)

    def word():
        return f"w{draw.randrange(3000)}"

    passage = [word() for _ in range(60)]
    out = []
    for size in (3, 5, 7, 9, 14, 25, 60, 150, 400):
        for _ in range(3):
            text = [word() for _ in range(size)]
            for _ in range(9):
                out.append(" ".join(text + (passage if draw.random() < 0.3 else [])))
                text = list(text)
                for _ in range(draw.choice([0, 1, 1, size // 60, size // 40])):
                    text[draw.randrange(len(text))] = word()
                if draw.random() < 0.2:
                    text.append(word())
    return out


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
@pytest.mark.parametrize(("frequent", "block"), [(64, 4096), (2, 4)])
def test_equals_comparing_every_pair(spark, monkeypatch, frequent, block, words, percent):
    # With 2, nearly all shingles of copies count as frequent and are indexed in combinations.
    monkeypatch.setattr(shingle_join, "FREQUENT_FROM", frequent)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    made = texts(frequent)
    for size in (7, 8, 9, 10):  # made-up short texts, each with a copy that has one word more
        text = " ".join(f"s{size}-{i}" for i in range(size))
        made += [text, f"{text} more"]
    docs = documents(spark, made).coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert found == direct(enumerate(made, 1), words, percent)
    assert len({c for _, c in found.values()}) < len(found) * 0.8


def test_a_large_group_around_one_text_equals_comparing_every_pair(spark, monkeypatch):
    # Made-up variants of one text, most of them just too different from each other.
    monkeypatch.setattr(shingle_join, "BLOCK", 30)
    draw = random.Random(5)
    base = [f"b{i}" for i in range(150)]
    made = []
    for i in range(150):
        text = list(base)
        for place in draw.sample(range(150), draw.choice([1, 2, 3, 3, 4, 5])):
            text[place] = f"v{i % 75}-{place}"
        made.append(" ".join(text))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, made), 4, 85).collect()}
    assert found == direct(enumerate(made, 1), 4, 85)
    assert 10 < len({c for _, c in found.values()}) < 140


@pytest.mark.parametrize(("percent", "smallest"), [(85, 6), (80, 4)])
def test_every_similar_pair_shares_an_index_entry(percent, smallest):
    import numpy as np

    assert shingle_join.only_equal(smallest - 1, percent) and not shingle_join.only_equal(smallest, percent)
    draw = np.random.default_rng(1)
    for _ in range(2000):
        size = int(draw.integers(smallest, 300))
        common = draw.integers(0, 1 << 63, size).astype(np.uint64)
        spare = size * (100 - percent) // percent
        cut = int(draw.integers(0, spare + 1))
        more = draw.integers(0, 1 << 63, spare).astype(np.uint64)
        a, b = (np.unique(np.concatenate([common, x])) for x in (more[:cut], more[cut:]))
        share = draw.choice([0.0, 0.05, 0.5, 1.0])
        levels = [((x >> np.uint64(7)) % np.uint64(1000) < share * 1000).astype(np.int8) for x in (a, b)]
        entries = [set(shingle_join.index_entries(x, level, percent).tolist()) for x, level in zip((a, b), levels, strict=True)]
        assert entries[0] & entries[1]


def test_long_texts_equal_comparing_every_pair(spark):
    # Made-up texts around the similarity limit, some with more shingles than the shortest bit string has places.
    draw = random.Random(8)
    made = []
    for size in (1900, 2100, 5000):
        base = [f"l{size}-{i}" for i in range(size)]
        for changed in (0, 50, 80, 100, 120, 150, 400):
            text = base[: size - draw.randrange(size // 10)]
            for place in draw.sample(range(len(text)), changed * size // 5000):
                text[place] = f"n{draw.random()}"
            made.append(" ".join(text))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, made), 4, 85).collect()}
    assert found == direct(enumerate(made, 1), 4, 85)
    assert 3 < len({c for _, c in found.values()}) < len(made)


def test_bit_strings_never_differ_in_more_places_than_the_sets():
    import numpy as np

    draw = np.random.default_rng(2)
    sizes = draw.integers(1, 9000, (300, 3))
    sets = [[np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64)) for n in row] for row in sizes]
    pairs = [(np.union1d(common, a), np.union1d(common, b)) for common, a, b in sets]
    bits = [[shingle_join.parity_bits(x) for x in side] for side in zip(*pairs, strict=True)]
    places = shingle_join.differing_places(*bits)
    assert all(n <= len(np.setxor1d(a, b)) for n, (a, b) in zip(places.tolist(), pairs, strict=True))
    assert shingle_join.differing_places(bits[0], bits[0]).max() == 0


def test_bit_strings_tell_long_sets_a_little_below_the_limit_apart():
    import numpy as np

    # Two sets of 4,000 with 84.0 hundredths in common; at most 16.2 of 200 places may differ at 85.
    draw = np.random.default_rng(3).integers(0, 1 << 63, 4348).astype(np.uint64)
    a, b = np.unique(draw[:4000]), np.unique(draw[348:])
    places = shingle_join.differing_places([shingle_join.parity_bits(a)], [shingle_join.parity_bits(b)])
    assert 100 * len(np.intersect1d(a, b)) < 85 * len(np.union1d(a, b))
    assert places[0] * 185 > (len(a) + len(b)) * 15


def test_entries_of_the_same_nodes_go_on_as_one(spark):
    rows = [(entry, node, 10, 3) for entry in range(50) for node in (1, 2, 3)] + [(99, 1, 10, 3), (99, 4, 10, 3), (100, 5, 10, 3)]
    shared = shingle_join._shared(spark.createDataFrame(rows, "entry long, node long, size int, rare int"))
    assert sorted((r.hub.node, r.node) for r in shared.collect()) == [(1, 2), (1, 3), (1, 4)]


def test_odd_rows_and_empty_table(spark):
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(odd_documents(spark)).collect())
    assert [r for r in found if r[0] in ("7", "8", "9")] == [("7", 0, "7"), ("8", 0, "8"), ("9", 0, "9")]
    assert [r[2] for r in found if r[0] in ("10", "11", "12")] == ["10", "10", "10", "11", "11"]
    assert similar_documents(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, *star, (200, 200), (302, 301), (301, 300), (300, 302)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys((300, 301, 302), 300)}
