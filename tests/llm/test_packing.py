import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kardia.llm.packing import pack_documents, pack_pieces, plan_sequences
from kardia.llm.token_ids import TextEncoder, read_vocabulary
from tests.llm.helpers import documents, odd_documents, sentences


def spread(plan):
    """The pieces of every planned sequence, as (offset, length)."""
    out = defaultdict(list)
    for run in plan:
        for i in range(run.count):
            out[run.sequence + i // run.each].append((run.offset + i % run.each * run.length, run.length))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_without_gaps(seed):
    draw = random.Random(seed)
    counts = Counter(min(100, 1 + int(draw.expovariate(0.03))) for _ in range(draw.choice([1, 7, 400, 5000])))
    sequences = spread(plan_sequences(counts, 100))
    assert Counter(n for s in sequences.values() for _, n in s) == counts
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
        assert sum(3 * n > 100 for _, n in pieces) <= 2
    least = -(-sum(n * c for n, c in counts.items()) // 100)
    assert len(sequences) <= max(least * 1.03 + 1, sum(c for n, c in counts.items() if 2 * n > 100))


def test_large_items_are_matched_with_the_longest_that_fits():
    assert len(spread(plan_sequences({60: 2, 40: 2, 55: 1, 45: 1, 34: 3}, 100))) == 5
    assert plan_sequences({}, 100) == []


def test_cached_encoding_equals_the_tokenizer():
    vocabulary = read_vocabulary()
    encoder, plain = TextEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    # Made-up texts with every kind of white space, runs of it, and words that repeat.
    draw = random.Random(3)
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\n ", "\t ", " ", "  ", "\x1c", "\x85 "]
    words = ["the", "l'été", "don't", "123", "!!", "日本", "x" * 80, "a_b", "\U0001f600"]
    for _ in range(300):
        text = "".join(draw.choice(gaps) + draw.choice(words) for _ in range(30)) + draw.choice(["", " ", "\n"])
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("make", [odd_documents, lambda spark: documents(spark, sentences(5, 60, 70))])
def test_documents_come_back_whole(spark, make):
    docs = make(spark)
    encoder = TextEncoder(read_vocabulary())
    ids = [(r.doc_id, encoder.encode(r.text) + bytes(4)) for r in docs.collect()]
    rows = pack_documents(docs, read_vocabulary(), capacity=256).collect()
    expected = []
    for doc_id, data in ids:
        total = len(data) // 4
        cuts = [0, *range((total - 1) % 256 + 1, total + 1, 256)]
        expected += [(doc_id, i, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]

    def key(r):
        return tuple(map(str, r))

    assert sorted([tuple(r)[:5] for r in rows], key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 256


def test_empty_table_and_wrong_lengths(spark):
    assert pack_documents(documents(spark, []), read_vocabulary()).count() == 0
    pieces = spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long")
    with pytest.raises(ValueError):
        pack_pieces(pieces, 8)


def test_vocabulary_path_is_a_parameter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert read_vocabulary(path) == read_vocabulary()
