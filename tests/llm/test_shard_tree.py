from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kardia.llm.shard_tree import Shard, assign_shard, grid_topology, number_slots, with_new_region


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).withColumnRenamed("id", "doc_id")


def shards(df, topology):
    return {r.doc_id: r.shard for r in assign_shard(df, "doc_id", topology, "shard").collect()}


def test_rows_follow_the_weights(keys):
    tree = [Shard(0, 0, 0, 1.0), Shard(1, 0, 1, 2.0), Shard(2, 1, 0, 1.0), Shard(3, 1, 0, 4.0), Shard(4, 1, 1, 0.0)]
    counts = Counter(shards(keys, tree).values())
    assert set(counts) == {0, 1, 2, 3}
    for shard in tree[:4]:
        assert counts[shard.number] == pytest.approx(20_000 * shard.weight / 8, rel=0.06)


def test_a_new_region_takes_rows_only_into_itself(keys):
    tree = grid_topology(3, 2, 4)
    before, after = shards(keys, tree), shards(keys, with_new_region(tree))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {24}
    assert len(moved) == pytest.approx(20_000 / 25, rel=0.15)


def test_a_changed_weight_moves_rows_only_out_of_its_subtree(keys):
    tree = grid_topology(3, 2, 2)
    lighter = [replace(s, weight=0.5) if s.number == 0 else s for s in tree]
    before, after = shards(keys, tree), shards(keys, lighter)
    region = {s.number: s.region for s in tree}
    for key, old in before.items():
        if old != after[key]:
            assert region[old] == 0


def test_slots_have_no_gaps_with_repeated_and_missing_keys(spark, keys):
    odd = keys.limit(500).union(keys.limit(300)).union(spark.range(50).select(F.lit(None).cast("long")))
    placed = number_slots(assign_shard(odd, "doc_id", grid_topology(2, 1, 3), "shard"), "shard", ["doc_id"])
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 850
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    empty = number_slots(assign_shard(keys.limit(0), "doc_id", grid_topology(2, 1, 3), "shard"), "shard", ["doc_id"])
    assert empty.count() == 0


def test_a_topology_without_weight_is_refused(keys):
    with pytest.raises(ValueError):
        assign_shard(keys, "doc_id", [Shard(0, 0, 0, 0.0)], "shard")
