"""A Merkle manifest of a dataset: proof that any one row belongs to it, unchanged.

Each row is a leaf, the hash of its fields.  Leaves of one tree (one language, say) stand
in order of their key; every ``fanout`` neighbours become the hash of their hashes until
one node is left, and the trees' top nodes are joined to the dataset's root alike.

Leaves are cut into aligned blocks, hashed block by block.  The blocks then learn what lies
above them by a butterfly exchange: in each round, groups of ``fanout`` blocks swap the
tops of the subtrees they have so far, and each of them computes the next ancestor itself.
After the last round every block knows the root and all siblings on its way up, without a
second pass from the top down.  Blocks missing at the end of a tree take part as empty ones.

A proof is an array of strings, one per level from leaf to root: the hashes of the run, with
``*`` where the node below belongs.

Odd input: null fields and empty texts have different hashes.  Rows that share a key are told
apart by the order of their hashes.  A null tree name is a tree, and comes first.  No rows
give no manifest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kardia.llm.ordering import join_equal, number_rows
from kardia.llm.staging import stage, start_python

LEAVES_PER_BLOCK = 4096


def row_hash(columns: list[str]) -> Column:
    """Hexadecimal SHA-256 of the columns: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    fields = []
    for name in columns:
        text = F.col(name).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _parent(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def _levels(leaves: list[str], fanout: int, size: int | None) -> list[list[str]]:
    """All levels above the leaves; with ``size``, as part of a larger tree, up to one node per ``size`` leaves."""
    levels, width = [leaves], 1
    while len(levels[-1]) > 1 if size is None else width < size:
        below = levels[-1]
        levels.append([_parent(below[i : i + fanout]) for i in range(0, len(below), fanout)])
        width *= fanout
    return levels


def _block_size(fanout: int) -> int:
    size = fanout
    while size * fanout <= LEAVES_PER_BLOCK:
        size *= fanout
    return size


def exchange(nodes: DataFrame, tree: str, fanout: int) -> DataFrame:
    """``nodes`` (tree, position from 0, hash) with the steps from each node to the top of its tree, and the top."""
    sizes = nodes.groupBy(tree).agg(F.max("position").alias("last"))
    rounds, reach = F.lit(0), 1
    largest = sizes.agg(F.max("last")).first()[0] or 0
    total = 0
    while reach <= largest:
        rounds = rounds + (F.col("last") >= reach).cast("int")
        reach *= fanout
        total += 1
    sizes = sizes.withColumn("rounds", rounds)
    empty = sizes.filter("last > 0").select(
        tree, F.explode(F.sequence("last", F.pow(F.lit(fanout), "rounds").cast("long") - 1)).alias("position"), "last"
    ).filter("position > last").select(tree, "position", F.lit(None).cast("string").alias("hash"))
    members = join_equal(nodes.select(tree, "position", "hash").unionByName(empty), sizes.drop("last"), [tree])
    members = members.withColumn("top", F.col("hash")).withColumn("steps", F.array().cast("array<string>"))
    for done in range(total):
        stride = fanout**done
        group = Window.partitionBy(tree, F.floor(F.col("position") / (stride * fanout)), F.col("position") % stride)
        place = F.floor(F.col("position") / stride) % fanout
        members = members.withColumn("run", F.sort_array(F.collect_list(F.struct(place.alias("place"), "top")).over(group)))
        present = F.filter("run", lambda x: x["top"].isNotNull())
        step = F.array_join(F.transform(present, lambda x: F.when(x["place"] == place, "*").otherwise(x["top"])), "")
        above = F.when(F.size(present) > 0, F.sha2(F.array_join(F.transform(present, lambda x: x["top"]), ""), 256))
        active = F.col("rounds") > done
        members = members.select(
            tree, "position", "hash", "rounds",
            F.when(active, above).otherwise(F.col("top")).alias("top"),
            F.when(active, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"),
        )
    return members.filter("hash is not null").drop("rounds")


def build_manifest(rows: DataFrame, key: str, tree: str, columns: list[str], fanout: int = 2) -> DataFrame:
    """key, copy (from 1, among rows of one key), tree, leaf, proof, subroot (the tree's top) and root of every row."""
    spark = rows.sparkSession
    start_python(spark)
    size = _block_size(fanout)
    hashes = rows.select(F.col(key).alias("key"), F.col(tree).alias("tree"), row_hash(columns).alias("leaf"))
    leaves = number_rows(hashes, ["tree"], ["key", "leaf"], "place", "manifest-leaves").select(
        _copy(), "key", "tree", "leaf", "place", F.floor(F.col("place") / size).alias("block")
    )
    tree_type, key_type = (hashes.schema[c].dataType.simpleString() for c in ("tree", "key"))

    def tops(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves = table["leaf"].to_pylist()
        return pa.table({
            "tree": table["tree"].slice(0, 1), "position": table["block"].slice(0, 1),
            "hash": _levels(leaves, fanout, size)[-1], "alone": _levels(leaves, fanout, None)[-1],
        })

    blocks = stage(
        leaves.select("tree", "block", "place", "leaf").groupBy("tree", "block")
        .applyInArrow(tops, f"tree {tree_type}, position long, hash string, alone string"),
        "manifest-blocks",
    )
    sizes = blocks.groupBy("tree").agg((F.max("position") == 0).alias("single"))
    blocks = join_equal(blocks, sizes, ["tree"])
    nodes = blocks.select("tree", "position", F.when(F.col("single"), F.col("alone")).otherwise(F.col("hash")).alias("hash"))
    above = stage(exchange(nodes, "tree", fanout), "manifest-trees")
    trees = number_rows(
        above.filter("position = 0").select("tree", F.col("top").alias("hash")), [], ["tree"], "position", "manifest-roots"
    )
    over = exchange(trees.withColumn("all", F.lit(0)), "all", fanout)
    crown = join_equal(trees.select("tree", "position"), over, ["position"]).select(
        "tree", F.col("top").alias("root"), F.col("steps").alias("last_steps")
    )
    upper = join_equal(join_equal(above, crown, ["tree"]), sizes, ["tree"]).select(
        "tree", F.col("position").alias("block"), "single", F.concat("steps", "last_steps").alias("steps"),
        F.col("top").alias("subroot"), "root",
    )

    def prove(leaves: pa.Table, upper: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        known = upper.to_pylist()[0]
        levels = _levels(leaves["leaf"].to_pylist(), fanout, None if known["single"] else size)
        steps = []
        for below in levels[:-1]:
            runs = [below[i : i + fanout] for i in range(0, len(below), fanout)]
            steps.append(["".join([*run[:i], "*", *run[i + 1 :]]) for run in runs for i in range(len(run))])
        proofs = []
        for place in range(leaves.num_rows):
            proof = []
            for level in steps:
                proof.append(level[place])
                place //= fanout
            proofs.append(proof + known["steps"])
        every = leaves.num_rows
        return leaves.select(["key", "copy", "tree", "leaf"]).append_column(
            "proof", pa.array(proofs, pa.list_(pa.string()))
        ).append_column("subroot", pa.array([known["subroot"]] * every)).append_column("root", pa.array([known["root"]] * every))

    return (
        leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(prove, f"key {key_type}, copy int, tree {tree_type}, leaf string, proof array<string>, subroot string, root string")
        .withColumnsRenamed({"key": key, "tree": tree})
    )


def _copy() -> Column:
    return F.row_number().over(Window.partitionBy("key").orderBy("leaf")).alias("copy")


def proof_hash() -> Column:
    """SHA-256 of all siblings in ``proof``, from leaf to root."""
    return F.sha2(F.replace(F.array_join("proof", ""), F.lit("*"), F.lit("")), 256)


def verify_rows(rows: DataFrame, manifest: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``manifest`` with ``folded_root``, the root that follows from the present ``rows`` and the
    proofs, and ``verified``, whether it is the root.  Both are null and false for a missing row;
    rows that the manifest does not have are left out."""
    present = rows.select(F.col(key).alias("key"), row_hash(columns).alias("leaf")).select("key", _copy(), F.col("leaf").alias("present"))
    found = join_equal(manifest, present.withColumnRenamed("key", key), [key, "copy"], "left")
    folded = F.aggregate("proof", F.col("present"), lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256))
    return found.withColumn("folded_root", folded).drop("present").withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )
