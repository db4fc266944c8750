"""Seeded, partition-independent pseudo-random numbers.

A draw that depends on row order or on the partition a row lands in changes when the
cluster changes.  Instead, every random choice in this package is a hash of a tag, a
seed and the row's own keys: the same inputs give the same choice on any cluster, and
the same value is easy to recompute in another SQL engine.

``h(tag, seed, k1, k2, ...)`` is the first 15 hex digits of
``md5(concat_ws(':', tag, seed, k1, k2, ...))`` read as a non-negative BIGINT.
Hash only integers and strings: engines print doubles differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(tag: str, seed: int, *keys) -> Column:
    """Non-negative 60-bit hash of ``tag:seed:key1:key2...``."""
    parts = [F.lit(str(tag)), F.lit(str(int(seed)))]
    for k in keys:
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_index(tag: str, seed: int, size: Column, *keys) -> Column:
    """A uniform choice in ``[0, size)`` driven by ``seeded_hash``.

    With 60 hash bits the modulo bias is below ``size / 2**60``.
    """
    return F.pmod(seeded_hash(tag, seed, *keys), size.cast("bigint"))
