"""Sharding by a weighted hash tree of regions, racks and shards.

Every row walks down the tree.  At each level it draws one number per child from a hash
of its key and the child's name, divided by the child's weight, and takes the smallest
draw; a child therefore receives rows in proportion to its weight, whatever the other
children are.  When a weight changes, only draws inside that subtree and at the levels
above it change, so rows move only into or out of the changed subtree.

Capacity is added as a new region (``with_new_region``): the rows that move all go to
the new shards.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many hash buckets, then offset by bucket, so
# no task sorts a whole shard.
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its share of the rows."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def grid_topology(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` regions of ``racks`` racks of ``shards`` equal shards, numbered from 0."""
    return [
        Shard((r * racks + k) * shards + s, r, k)
        for r in range(regions)
        for k in range(racks)
        for s in range(shards)
    ]


def with_new_region(topology: list[Shard], weights: tuple[float, ...] = (1.0,)) -> list[Shard]:
    """The topology with one more region of one rack, holding a shard for each weight."""
    number = max(s.number for s in topology) + 1
    region = max(s.region for s in topology) + 1
    return topology + [Shard(number + i, region, 0, w) for i, w in enumerate(weights)]


def _pick(key: Column, children: list[tuple[str, int, float]]) -> Column:
    """The number of the child with the smallest draw; children: name, number, weight."""
    draws = []
    for name, number, weight in children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(zlib.crc32(name.encode()))), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(number).alias("child")))
    return (draws[0] if len(draws) == 1 else F.least(*draws))["child"]


def _branch(on: Column, cases: dict[int, Column]) -> Column:
    out = F.when(F.lit(False), F.lit(None).cast("int"))
    for value, result in cases.items():
        out = out.when(on == value, result)
    return out


def assign_shard(df: DataFrame, key: str, topology: list[Shard], into: str) -> DataFrame:
    """``df`` with the shard number of each row in column ``into``.

    Depends on the key and the topology only.  Rows without a key are one key.  Shards of
    weight 0 get no rows.
    """
    live = sorted((s for s in topology if s.weight > 0), key=lambda s: (s.region, s.rack, s.number))
    if not live:
        raise ValueError("the topology has no shard with a weight above 0")
    regions = {r: list(g) for r, g in groupby(live, key=lambda s: s.region)}
    racks = {r: {k: list(g) for k, g in groupby(members, key=lambda s: s.rack)} for r, members in regions.items()}

    def total(members):
        return sum(s.weight for s in members)

    region, rack = f"__{into}_region", f"__{into}_rack"
    key_col = F.col(key)
    return (
        df.withColumn(region, _pick(key_col, [(f"region {r}", r, total(m)) for r, m in regions.items()]))
        .withColumn(rack, _branch(F.col(region), {
            r: _pick(key_col, [(f"rack {r}/{k}", k, total(m)) for k, m in by_rack.items()])
            for r, by_rack in racks.items()
        }))
        .withColumn(into, _branch(F.col(region), {
            r: _branch(F.col(rack), {
                k: _pick(key_col, [(f"shard {s.number}", s.number, s.weight) for s in m]) for k, m in by_rack.items()
            })
            for r, by_rack in racks.items()
        }))
        .drop(region, rack)
    )


def number_slots(df: DataFrame, shard: str, order: list[str], into: str = "slot") -> DataFrame:
    """``df`` with a gapless number from 0 within each shard, in column ``into``.

    Rows go to hash buckets of ``order``, are numbered within (shard, bucket), and each
    bucket starts where the one before it ends.  Rows equal in ``order`` are numbered in
    any order.
    """
    bucketed = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy("__shard").orderBy("__start_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(F.col(shard).alias("__shard"), F.col("__bucket").alias("__start_of"))
        .count()
        .select("__shard", "__start_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(shard, "__bucket").orderBy(*order)
    numbered = bucketed.withColumn("__place", F.row_number().over(within) - 1)
    on = (numbered[shard] == starts["__shard"]) & (numbered["__bucket"] == starts["__start_of"])
    return numbered.join(starts, on).withColumn(into, F.col("__start") + F.col("__place")).select(*df.columns, into)
