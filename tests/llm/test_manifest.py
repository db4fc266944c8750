"""The manifest against a tree that is built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kardia.llm import manifest
from tests.llm.helpers import documents, odd_documents

FIELDS = ["doc_id", "text", "lang"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def tree(nodes, fanout):
    """The top node and, for each leaf, its siblings on the way there."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), fanout):
            run = range(start, min(start + fanout, len(nodes)))
            for node in run:
                for i in owners[node]:
                    siblings[i] += [nodes[other] for other in run if other != node]
        starts = range(0, len(nodes), fanout)
        owners = [sum(owners[s : s + fanout], []) for s in starts]
        nodes = [sha("".join(nodes[s : s + fanout])) for s in starts]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_one_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "LEAVES_PER_BLOCK", 9)
    docs = documents(spark, [f"text {i}" for i in range(150)] + ["", None]).withColumn(
        "lang", F.when(F.col("doc_id") % 5 == 0, None).when(F.col("doc_id") == 7, "é").when(F.col("doc_id") < 9, "de").otherwise("en")
    )
    rows = docs.collect()
    by_tree = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_tree.setdefault(r.lang, []).append(r)
    names = sorted(by_tree, key=lambda x: (x is not None, (x or "").encode()))
    tops = {n: tree([leaf(r) for r in by_tree[n]], fanout) for n in names}
    root, over = tree([tops[n][0] for n in names], fanout)
    expected = {}
    for n, last in zip(names, over, strict=True):
        for r, siblings in zip(by_tree[n], tops[n][1], strict=True):
            expected[r.doc_id] = (leaf(r), tops[n][0], root, sha("".join(siblings + last)), root, True)
    made = manifest.build_manifest(docs, "doc_id", "lang", FIELDS, fanout)
    checked = manifest.verify_rows(docs, made, "doc_id", FIELDS).withColumn("proof_hash", manifest.proof_hash())
    found = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_hash, r.folded_root, r.verified) for r in checked.collect()}
    assert found == expected


def test_odd_rows_and_changes(spark):
    docs = odd_documents(spark)
    made = manifest.build_manifest(docs, "doc_id", "lang", FIELDS)
    assert made.count() == docs.count()
    assert manifest.verify_rows(docs, made, "doc_id", FIELDS).filter("not verified").count() == 0
    changed = docs.filter("doc_id is null or doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 8, "").otherwise(F.col("text")))
    wrong = manifest.verify_rows(changed, made, "doc_id", FIELDS).filter("not verified")
    assert sorted((r.doc_id, r.folded_root is None) for r in wrong.collect()) == [(7, True), (8, False)]
    assert manifest.build_manifest(docs.limit(0), "doc_id", "lang", FIELDS).count() == 0
