"""Words of whole texts as 64-bit hashes, computed by NumPy without a Python object per word."""

from __future__ import annotations

import re

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_AFTER_WORD = re.compile(rb"[ \t-\r]")
# A word's hash is a polynomial of random values of its bytes, modulo 2 ** 64.
_BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    values = _BYTES[data]
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * up[: len(data)], out=sums[1:])
    last = values[ends - 1] + values[np.maximum(ends - 2, starts)] * np.uint64(3) + values[np.maximum(ends - 3, starts)] * np.uint64(5)
    return mix((sums[ends] - sums[starts]) * down[starts]), last


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the text, in order, and one of its last three bytes.

    Words are runs of bytes other than space and tab to carriage return, with A to Z in
    lower case.  Very long texts are taken in segments that end between words.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    found, start = [], 0
    while len(data) - start > _SEGMENT:
        gap = _AFTER_WORD.search(data, start + _SEGMENT - 4096)
        if not gap:
            break
        found.append(_hash(np.frombuffer(data[start : gap.start()], np.uint8)))
        start = gap.start()
    found.append(_hash(np.frombuffer(data[start:] if start else data, np.uint8)))
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found, strict=True))
