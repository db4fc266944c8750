import zlib

import numpy as np
import pytest

from kardia.llm import token_store
from kardia.llm.token_ids import TextEncoder, read_vocabulary
from tests.llm.helpers import documents, odd_documents, sentences


@pytest.mark.parametrize("values", [
    [], [5], [0, 0, 0], [-9, -9, 4, 1 << 40], list(range(0, 90_000, 7)), [0] * 2000 + [10**6] * 2000, [-(1 << 63), (1 << 63) - 1],
])
def test_select_returns_every_value(values):
    array = np.array(values, np.int64)
    encoded = token_store.EliasFano.of(array)
    assert encoded.select(np.arange(len(values))).tolist() == values
    if values:
        assert encoded.select(np.array([len(values) - 1, 0])).tolist() == [values[-1], values[0]]


def test_space_is_near_the_minimum():
    lengths = np.random.default_rng(1).integers(1, 2000, 50_000)
    encoded = token_store.EliasFano.of(np.cumsum(lengths))
    assert (len(encoded.low) + len(encoded.high)) * 8 / 50_000 < 2.1 + np.log2(1000)


@pytest.mark.parametrize("make", [odd_documents, lambda spark: documents(spark, sentences(2, 300, 30))])
def test_documents_read_back_in_order(spark, scratch, make):
    docs = make(spark)
    folder = f"{scratch}/store"
    manifest = token_store.write_token_store(docs, folder, read_vocabulary(), 2)
    encoder = TextEncoder(read_vocabulary())
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text))
    start, expected = 0, []
    for r in rows:
        data = encoder.encode(r.text) + np.array([2], "<u4").tobytes()
        expected.append((r.doc_id, start, len(data) // 4, zlib.crc32(data)))
        start += len(data) // 4
    found = token_store.read_documents(spark, folder).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[1]) == expected
    assert sum(r.ids for r in manifest.collect()) == start


def test_one_document_is_found_without_the_others(spark, scratch):
    folder = f"{scratch}/store"
    manifest = token_store.write_token_store(documents(spark, ["first one", "second", "the third"]), folder, read_vocabulary(), 2)
    found = {}
    for r in manifest.collect():
        file = token_store.TokenFile(f"{folder}/{r.file}")
        for i, doc_id in enumerate(file.doc_ids(0, len(file))):
            first, last = file.bounds.select(np.array([i, i + 1])).tolist()
            found[doc_id] = file.ids(first, last).astype("<u4").tobytes()
    encoder = TextEncoder(read_vocabulary())
    assert found[2] == encoder.encode("second") + np.array([2], "<u4").tobytes()
    assert sorted(found) == [1, 2, 3]


def test_empty_table(spark, scratch):
    token_store.write_token_store(documents(spark, []), f"{scratch}/store", read_vocabulary(), 2)
    assert token_store.read_documents(spark, f"{scratch}/store").count() == 0
