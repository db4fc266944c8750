"""Exact similarity join of documents on their word shingles, by token combinations.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Shingles have one order for all documents: rare ones first, then by how often they occur.
Two similar sets either share a rare shingle among the first few of both (the prefix), or
nothing but frequent ones.  So the index holds

* for rare shingles, each one of the prefix by itself;
* for sets whose prefix reaches into the frequent shingles, combinations of these: the
  frequent shingles fall into more parts than two similar sets can differ in, so at least
  one part is equal in both, and each part is one entry.

Which shingles count as frequent changes how much is compared, never what is found.

Equal sets are one node.  In each index entry the nodes are first compared with the one
that has the fewest rare shingles, which is enough to join most of a large group of near
copies.  Nodes of an entry that are then still in different components are compared with
each other in blocks of bounded size, by short bit strings; only pairs that these do not
rule out become rows, and have their sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kardia.llm.components import connected_components
from kardia.llm.staging import stage, start_python, text_key
from kardia.llm.words import mix, word_hashes

# Shingles are counted in runs of so many; one that stands in a single set of a run is rare.
COUNTED_TOGETHER = 2_000_000
FREQUENT_FROM, MOST_FREQUENT = 64, 1_000_000
# Nodes of a large index entry are compared in blocks of about so many.
BLOCK = 4096
# In an entry of up to so many nodes, all pairs are compared at once.
FEW_NODES = 32
# A node that many others are compared with is copied once for each so many of them.
COMPARED_TOGETHER = 500
# Size of the table that marks the texts whose sets are needed, and of Spark's bitmaps.
_FILTER_BITS, _BUCKET_BITS = 1 << 25, 32768
_PARITY_BITS = 2048  # at least; larger sets have longer strings


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a shorter text is one."""
    hashes = word_hashes(text)[0]
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mix(out))


def parity_bits(shingles: np.ndarray) -> bytes:
    """A short bit string in which two sets differ by no more places than in shingles.

    It has at least four places for each shingle, so that few differences fall into one place
    and cancel out: sets that are a little less similar than asked for are then told apart by it.
    """
    places = max(_PARITY_BITS, 1 << (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(strings: Sequence[bytes], length: int) -> np.ndarray:
    """Bit strings as rows of ``length`` bytes.  Longer ones are folded, as if they had been made
    with that length."""
    rows = (
        s if len(s) == length else np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length // 8)).tobytes()
        for s in strings
    )
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(strings), -1)


def shortened(strings: pd.Series) -> pd.Series:
    """Bit strings folded to a quarter, or to the shortest length."""
    return pd.Series([folded([s], max(len(s) // 4, _PARITY_BITS // 8)).tobytes() for s in strings], dtype=object)


def differing_places(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """In how many places each bit string of ``a`` differs from that of ``b``."""
    shorter = np.array([min(len(x), len(y)) for x, y in zip(a, b, strict=True)], np.int64)
    out = np.zeros(len(shorter), np.int64)
    for length in np.unique(shorter).tolist():
        at = np.flatnonzero(shorter == length)
        one, other = (folded([side[i] for i in at], length) for side in (a, b))
        out[at] = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
    return out


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit digest of the set, as a signed integer."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares with any similar one, at least."""
    return -(-size * percent // 100)


def only_equal(size: int, percent: int) -> bool:
    """Whether a set of ``size`` is too small to be similar to one with a shingle more."""
    return 100 * size < percent * (size + 1)


def size_class(size: int, percent: int) -> tuple[int, int]:
    """The class of a set size and the largest size in it.  Similar sets are in the same
    class or in neighbouring ones."""
    number, last = 0, 8
    while size > last:
        number, last = number + 1, (last + 1) * 100 // percent
    return number, last


def index_entries(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set; ``levels``: 0 for rare shingles, else higher with frequency."""
    size = len(shingles)
    prefix = size - least_overlap(size, percent) + 1
    rare = shingles[levels == 0]
    if len(rare) >= prefix:
        return rare[:prefix]
    frequent = np.sort(shingles[levels > 0])
    number, last = size_class(size, percent)
    entries = [rare]
    for group, largest in ((number, last), (number + 1, (last + 1) * 100 // percent)):
        # Two sets of up to ``largest`` shingles differ in at most so many; a quarter more parts
        # make sure that an equal part is not an empty one.
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if differ < 12:
            entries.append(_pairs(frequent, size - least_overlap(size, percent) + 2 - len(rare), group))
            continue
        parts = (differ + 1) * 5 // 4
        part = (frequent >> np.uint64(20)) % np.uint64(parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part.astype(np.int64), (frequent ^ np.uint64(group)) * np.uint64(0xD6E8FEB86659FD93))
        sums = sums[sums != 0]
        entries.append((sums ^ sums >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(group))
    return np.unique(np.concatenate(entries))


def _pairs(frequent: np.ndarray, length: int, group: int) -> np.ndarray:
    """Combinations of two among the first frequent shingles, for small sets."""
    first = frequent[: max(length, 0)]
    a, b = np.triu_indices(len(first), 1)
    return (first[a] * np.uint64(0x9E3779B97F4A7C15) ^ first[b]) * np.uint64(0xD6E8FEB86659FD93)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """A row per document (doc_id, text_key, node, size, parity), and rows of how many sets hold a
    shingle (shingle, times), counted over runs of documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count, nodes = [], 0, set()

        def counted() -> pd.DataFrame:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            often = times > 1
            return pd.DataFrame({"shingle": found[often].view(np.int64), "times": times[often]})

        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
                shingles = shingle_set(text, words)
                node = node_of(shingles)
                rows.append((doc_id, key, node, len(shingles), parity_bits(shingles)))
                if len(shingles) and node not in nodes:
                    nodes.add(node)
                    held.append(shingles)
                    count += len(shingles)
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "node", "size", "parity"])
            if count > COUNTED_TOGETHER:
                yield counted()
                held, count, nodes = [], 0, set()
        if held:
            yield counted()

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_key("text").alias("text_key"), "text")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = {"doc_id": object, "text_key": "Int64", "node": "Int64", "size": "Int64", "parity": object, "shingle": "Int64", "times": "Int64"}
        for frame in run(batches):
            yield frame.reindex(columns=list(columns)).astype(columns)

    found = texts.mapInPandas(whole, "doc_id string, text_key long, node long, size long, parity binary, shingle long, times long")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, a bounded number, and the level of each."""
    totals = counts.groupBy("shingle").agg(F.sum("times").alias("times")).filter(F.col("times") >= FREQUENT_FROM)
    totals = totals.withColumn("level", F.floor(F.log2("times")).cast("int"))
    sizes = sorted(((r[0], r[1]) for r in totals.groupBy("level").count().collect()), reverse=True)
    held, lowest = 0, 1 << 30
    for level, number in sizes:
        if held + number > MOST_FREQUENT:
            break
        held, lowest = held + number, level
    rows = totals.filter(F.col("level") >= lowest).select("shingle", "level").toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["level"].to_numpy(np.int8)[order]


def _entries(docs: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The index: (entry, node, size, rare), with how many of the node's shingles are rare."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = set()
        known, levels = shared.value
        for batch in batches:
            entries, owners, sizes, rare = [np.empty(0, np.uint64)], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                node = node_of(shingles)
                if only_equal(len(shingles), percent) or node in nodes:
                    continue
                nodes.add(node)
                level = np.zeros(len(shingles), np.int8)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    level = np.where(known[at] == shingles, levels[at], 0)
                entries.append(index_entries(shingles, level, percent))
                owners.append(node)
                sizes.append(len(shingles))
                rare.append(np.count_nonzero(level == 0))
            if len(nodes) > 1_000_000:
                nodes.clear()
            each = [len(e) for e in entries[1:]]
            yield pd.DataFrame({
                "entry": np.concatenate(entries).view(np.int64),
                "node": np.repeat(np.array(owners, np.int64), each),
                "size": np.repeat(np.array(sizes, np.int64), each),
                "rare": np.repeat(np.array(rare, np.int64), each),
            })

    return docs.select("text").mapInPandas(run, "entry long, node long, size int, rare int")


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose parity bits differ in more places than two
    similar sets of their sizes can."""

    def differ(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(differing_places(a.to_numpy(), b.to_numpy()))

    # The nodes of the pairs are few, so the others' bit strings are left where they are.
    pairs = stage(pairs, "shingle-close")
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = stage(nodes.join(met, "node", "left_semi").select("node", "size", "parity"), "shingle-strings")
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.struct("size", "parity").alias(f"__{side}")), side)
    places = F.pandas_udf(differ, "long")("__a.parity", "__b.parity")
    most = (F.col("__a.size") + F.col("__b.size")) * (100 - percent)
    return pairs.filter(places * (100 + percent) <= most).select("a", "b")


def _sets(docs: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the texts with the given ``text_key``, and perhaps of a few others.

    A bit table of fixed size tells the tasks which texts are wanted, so texts are neither
    joined nor shuffled.
    """
    bit = F.pmod("text_key", F.lit(_FILTER_BITS)) + 1
    rows = wanted.groupBy((F.bitmap_bucket_number(bit) - 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    table = np.zeros((_FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, bits in rows.collect():
        table[bucket] = np.frombuffer(bytes(bits), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["text_key"].to_numpy(np.int64) % _FILTER_BITS
            hits = batch["text"][(shared.value[place >> 3] >> (place & 7) & 1).astype(bool)]
            sets = [shingle_set(text, words) for text in hits]
            yield pd.DataFrame({"node": [node_of(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    found = docs.select(text_key("text").alias("text_key"), "text").mapInPandas(run, "node long, shingles binary")
    return found.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar.

    The set of ``a`` is sent once for every few hundred partners, with the partners' sets.
    """
    copies = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("copies"))
    chunk = F.pmod(F.xxhash64("b"), F.col("copies"))
    partners = pairs.join(copies, "a").select("a", chunk.alias("chunk"), F.col("b").alias("node"), F.lit(1).alias("partner"))
    hubs = copies.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("chunk"))
    hubs = hubs.select("a", "chunk", F.col("a").alias("node"), F.lit(0).alias("partner"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub = np.empty(0, np.uint64)
        for batch in batches:
            found = []
            for a, node, partner, data in zip(batch["a"], batch["node"], batch["partner"], batch["shingles"], strict=True):
                own = np.frombuffer(data, np.uint64)
                if not partner:
                    hub = own
                    continue
                both = np.sort(np.concatenate([hub, own]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= percent * (len(both) - common):
                    found.append((a, node))
            yield pd.DataFrame(found, columns=["a", "b"])

    together = partners.unionByName(hubs).join(sets, "node").repartition("a", "chunk")
    return together.sortWithinPartitions("a", "chunk", "partner").select("a", "node", "partner", "shingles").mapInPandas(
        run, "a long, b long"
    )


def _block_pairs(block: dict[str, np.ndarray], percent: int, first_only: bool) -> Iterator[np.ndarray]:
    """Pairs of nodes from the two sides of a block that may be similar, as rows (a, b).

    Folded, two bit strings differ in no more places than in full, so longer ones are only
    compared where the shorter ones leave it open.
    """
    node, component, size = block["node"], block["component"], block["size"].astype(np.int64)
    whole = block["parity"]
    long = np.array([8 * len(bits) > _PARITY_BITS for bits in whole])
    parity = folded(whole, _PARITY_BITS // 8)
    quarter = np.ascontiguousarray(np.bitwise_xor.reduce(parity.reshape(len(node), 4, -1), axis=1).T)
    one, other = np.flatnonzero(block["one"]), np.flatnonzero(block["other"])
    for start in range(0, len(one), 64):
        some = one[start : start + 64]
        places = np.zeros((len(some), len(other)), np.uint16)
        for word in quarter:
            places += np.bitwise_count(word[some][:, None] ^ word[other])
        most = (size[some][:, None] + size[other]) * (100 - percent) // (100 + percent)
        i, j = np.nonzero((places <= most) & (component[some][:, None] != component[other]))
        kept = [np.empty(0, bool)]
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            a, b = some[x], other[y]
            close = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64) <= most[x, y]
            both = np.flatnonzero(close & long[a] & long[b])
            close[both] = differing_places(whole[a[both]], whole[b[both]]) <= most[x[both], y[both]]
            kept.append(close)
        kept = np.concatenate(kept)
        i, j = i[kept], j[kept]
        if first_only:
            found, at = np.unique(j, return_index=True)  # the first of each, as i ascends
            yield np.column_stack([node[some[i[at]]], node[other[found]]])
            other = np.delete(other, found)
        else:
            yield np.column_stack([node[some[i]], node[other[j]]])


def _across(open_entries: DataFrame, nodes: DataFrame, percent: int, first_only: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share an entry (entry, node, size, component), are in different
    components and may be similar; with ``first_only``, one pair for each node and block.

    An entry of many nodes is cut into blocks by hash, and every two of its blocks meet in a task.
    The bit strings stand in a row for each entry of a node, so they are shortened for this; the
    pairs that are left are few, and are looked at again with the whole strings.
    """
    short = nodes.select("node", F.pandas_udf(shortened, "binary")("parity").alias("parity"))
    blocks = open_entries.groupBy("entry").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rows = open_entries.join(blocks, "entry").withColumn("own", own).join(short, "node")
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select(
        "entry", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
        "node", "component", "size", "parity", (F.col("own") <= F.col("met")).alias("one"), (F.col("own") >= F.col("met")).alias("other"),
    )
    key = ["entry", "low", "high"]

    def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        held, last = [], None
        for batch in batches:
            keys = batch[key].to_numpy(np.int64)
            columns = {c: batch[c].to_numpy() for c in batch.columns if c not in key}
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if held and last != tuple(keys[start]):
                    yield {c: np.concatenate([x[c] for x in held]) for c in held[0]}
                    held = []
                last = tuple(keys[start])
                held.append({c: x[start:end] for c, x in columns.items()})
        if held:
            yield {c: np.concatenate([x[c] for x in held]) for c in held[0]}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, count = [np.empty((0, 2), np.int64)], 0
        for block in whole_blocks(batches):
            if (block["component"] == block["component"][0]).all():
                continue
            for pairs in _block_pairs(block, percent, first_only and len(block["node"]) > FEW_NODES):
                found.append(np.sort(pairs, axis=1))
                count += len(pairs)
                if count > 100_000:
                    yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
                    found, count = found[:1], 0
        yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    pairs = rows.repartition(*key).sortWithinPartitions(*key, "node").mapInPandas(run, "a long, b long").distinct()
    return _possible(pairs, nodes, percent)


def _shared(entries: DataFrame) -> DataFrame:
    """The index entries of several nodes: (entry, node, size, hub) for each node but the hub.

    Near copies have many entries in common.  Entries with the same hub and the same ends by
    node and by hash hold nearly the same nodes, and go on as one entry with all of these.
    """
    entry, hashed = Window.partitionBy("entry"), F.xxhash64("node")
    ends = {"low": F.min("node"), "high": F.max("node"), "first": F.min(hashed), "last": F.max(hashed)}
    rows = entries.select(
        "node", "size", F.min(F.struct("rare", "node", "size")).over(entry).alias("hub"), *[end.over(entry).alias(n) for n, end in ends.items()]
    )
    return rows.filter("low != high and node != hub.node").select(F.xxhash64("hub.node", *ends).alias("entry"), "node", "size", "hub").distinct()


def _near_copies(docs: DataFrame, described: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame | None:
    """The components of similar, unequal sets: (node, component); None if there are none."""
    shared = stage(_shared(_entries(docs, words, percent, frequent)), "shingle-candidates")
    if shared.isEmpty():
        return None
    # One text stands for all with the same set.
    met = shared.select(F.explode(F.array("node", "hub.node")).alias("node")).distinct()
    nodes = described.join(met, "node", "left_semi").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("size", "parity")], F.min("text_key").alias("text_key")
    )
    nodes = stage(nodes, "shingle-nodes")

    def links_among(pairs: DataFrame) -> DataFrame:
        pairs = stage(pairs, "shingle-pairs")
        either = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = _sets(docs, words, nodes.join(either, "node", "left_semi"))
        return stage(_similar(pairs, sets, percent), "shingle-links")

    near = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
    pairs = shared.filter(near).select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
    links = links_among(_possible(pairs.distinct(), nodes, percent))
    # One possible partner for each node joins most groups that the hubs are not part of, so that
    # few pairs are left when all are taken.  Entries of few nodes are done with after the first time.
    for first_only in (True, False):
        components = connected_components(links)
        rest = shared.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = rest.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes"))
        mixed = mixed.filter("low != high").filter(F.col("nodes") > (0 if first_only else FEW_NODES))
        rest = stage(rest.join(mixed.select("entry"), "entry").drop("hub"), "shingle-candidates")
        if rest.isEmpty():
            return components
        links = links.unionByName(links_among(_across(rest, nodes, percent, first_only)))
    return connected_components(links)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text_key, n_shingles, component_id.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` hundredths or more; ``component_id`` is the smallest doc_id that links lead
    to.  Words are separated by white space and compared with A to Z in lower case; fewer
    than ``words`` words are one shingle.  Documents without words, and null texts, link
    with nothing and have their own id.
    """
    start_python(docs.sparkSession)
    described = stage(_describe(docs, words), "shingle-counts")
    frequent = _frequent(described.filter("shingle is not null").select("shingle", "times"))
    rows = described.filter("node is not null").select(
        "doc_id", "text_key", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("node")).alias("node")
    )
    near = _near_copies(docs, described.filter("size > 0"), words, percent, frequent)
    if near is None:
        rows = rows.withColumn("component", F.col("node"))
    else:
        rows = rows.join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
    )
