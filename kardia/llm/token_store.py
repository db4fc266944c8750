"""Token-id files with Elias-Fano encoded document boundaries.

A store is a folder of binary files and a ``manifest`` table.  Documents stand in
ascending doc_id order (those without an id first) and each file holds, one after the
other:

* a JSON header line: format, number of documents and ids, bytes per id, documents
  without an id, and the two sequences below (lowest value, low bits, byte lengths);
* the ids of all documents, end ids included, concatenated, in 2 or 4 bytes each;
* the document boundaries, ``n + 1`` offsets into the ids, Elias-Fano encoded;
* the document ids, Elias-Fano encoded.

Elias-Fano keeps the low bits of each value as they are and the high bits as a unary bit
string, about ``2 + log2(range / n)`` bits a value.  A count of ones per 512-bit block
lets ``select`` find any boundary without decoding the others.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kardia.llm.staging import start_python
from kardia.llm.token_ids import text_encoder

# Ids per file; a task with more writes several files.
FILE_IDS = 8_000_000
_BLOCK = 512


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space, with random access."""

    def __init__(self, lowest: int, low_bits: int, n: int, low: bytes, high: bytes) -> None:
        self.lowest, self.low_bits, self.n, self.low, self.high = lowest, low_bits, n, low, high
        bits = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.int64)
        self._ones_before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        lowest = int(values[0]) if n else 0
        above = values.astype(np.int64).view(np.uint64) - np.int64(lowest).view(np.uint64)
        span = int(above[-1]) if n else 0
        low_bits = max(0, (span // n).bit_length() - 1) if n else 0
        places = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        size = -(-(int(places[-1]) + 1 if n else 1) // _BLOCK) * _BLOCK
        high = np.zeros(size, np.uint8)
        high[places] = 1
        low = (above[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(lowest, low_bits, n, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def select(self, which: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        which = np.asarray(which, np.int64)
        block = np.searchsorted(self._ones_before, which, side="right") - 1
        used, inverse = np.unique(block, return_inverse=True)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8).reshape(-1, _BLOCK // 8)[used], axis=1)
        ones = np.flatnonzero(bits)  # of the blocks in use, one after the other
        first = np.concatenate([[0], np.cumsum(bits.sum(axis=1, dtype=np.int64))])
        place = ones[first[inverse] + which - self._ones_before[block]] % _BLOCK + block * _BLOCK
        value = (place - which).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            at = which[:, None] * self.low_bits + np.arange(self.low_bits)
            low = np.frombuffer(self.low, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            value |= (low.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (value + np.int64(self.lowest).view(np.uint64)).view(np.int64)

    def header(self) -> list[int]:
        return [self.lowest, self.low_bits, self.n, len(self.low), len(self.high)]


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_file(folder: str, doc_ids: list[int | None], lengths: list[int], ids: list[bytes], width: int) -> str:
    bounds = EliasFano.of(np.concatenate([[0], np.cumsum(np.array(lengths, np.int64))]))
    known = EliasFano.of(np.array([d for d in doc_ids if d is not None], np.int64))
    header = {
        "format": "token-ids-1", "documents": len(doc_ids), "ids": int(sum(lengths)), "width": width,
        "without_id": len(doc_ids) - known.n, "bounds": bounds.header(), "doc_ids": known.header(),
    }
    files, path = _open(f"{folder}/{uuid.uuid4().hex}.ids")
    with files.open_output_stream(path) as out:
        out.write(json.dumps(header).encode() + b"\n")
        out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
        for part in (bounds.low, bounds.high, known.low, known.high):
            out.write(part)
    return path.rpartition("/")[2]


class TokenFile:
    """One file of a store, opened for reading by document."""

    def __init__(self, path: str) -> None:
        files, inner = _open(path)
        self._file = files.open_input_file(inner)
        head = b""
        while b"\n" not in head:
            head += self._file.read_at(4096, len(head))
        head = head[: head.index(b"\n") + 1]
        self.header = json.loads(head)
        self._start = len(head)
        at = self._start + self.header["ids"] * self.header["width"]
        parts = []
        for name in ("bounds", "doc_ids"):
            lowest, low_bits, n, low, high = self.header[name]
            parts.append(EliasFano(lowest, low_bits, n, self._file.read_at(low, at), self._file.read_at(high, at + low)))
            at += low + high
        self.bounds, self._known = parts

    def __len__(self) -> int:
        return self.header["documents"]

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """Ids of the documents at places ``first`` to ``last``, the last left out."""
        empty = self.header["without_id"]
        known = self._known.select(np.arange(max(first, empty), max(last, empty)) - empty)
        return [None] * (min(last, empty) - min(first, empty)) + known.tolist()

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from offset ``first`` to ``last``, the last left out."""
        width = self.header["width"]
        data = self._file.read_at((last - first) * width, self._start + first * width)
        return np.frombuffer(data, f"<u{width}")


def write_token_store(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and write them below ``folder``.

    Returns the manifest (written there too): for each file its name, order, number of
    documents and ids, and the ids of all files before it.  Only files that the manifest
    names belong to the store, so what a lost or repeated task leaves behind is ignored.
    Null texts are empty: such a document is the end id alone.
    """
    spark = docs.sparkSession
    start_python(spark)
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    shared = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        width = 2 if max(encoder._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, part, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pd.DataFrame:
            name = _write_file(folder, doc_ids, lengths, ids, width)
            return pd.DataFrame([(name, part, number, len(doc_ids), held)], columns=["file", "part", "number", "documents", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                found = encoder.encode(text) + end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(found) // 4)
                ids.append(found)
                held += len(found) // 4
                if held >= FILE_IDS:
                    yield flush()
                    doc_ids, lengths, ids, held, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flush()

    # Ids travel as decimals so that pandas does not turn a column with nulls into floats.
    written = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
        .mapInPandas(write, "file string, part int, number int, documents long, ids long")
    )
    written.write.parquet(f"{folder}/manifest")
    return open_manifest(spark, folder)


def open_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a store in document order, each with the ids before it as ``start``."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store, read from its files: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32 of its ids as little-endian unsigned 32-bit integers."""
    start_python(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"], strict=True):
                file = TokenFile(f"{folder}/{name}")
                for first in range(0, len(file), 256):
                    last = min(first + 256, len(file))
                    bounds = file.bounds.select(np.arange(first, last + 1))
                    ids = memoryview(file.ids(int(bounds[0]), int(bounds[-1])).astype("<u4").tobytes())
                    places = (4 * (bounds - bounds[0])).tolist()
                    checks = [zlib.crc32(ids[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]
                    yield pd.DataFrame({
                        "doc_id": pd.array(file.doc_ids(first, last), dtype="Int64"),
                        "start": start + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": checks,
                    })

    files = open_manifest(spark, folder).select("file", "start")
    return files.repartition("file").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
