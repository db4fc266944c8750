"""How hard a text would be to guess, as the bits of its cheapest description.

The text is cut into spans, and each span costs the number of guesses (as a power of two)
that someone needs who knows its kind: a common word, a date, a repeat of what came before,
a walk over neighbouring keys, or else any characters.  Dynamic programming finds the cut
with the least sum.  A word's guesses are all counted words divided by the word's own count,
which is at least its rank.
"""

from __future__ import annotations

import math
import re

# Rows of a US keyboard; keys next to each other in a row, or above one another, are neighbours.
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
# Digits and signs that often stand for letters.
_LETTER_OF = str.maketrans("430157@$!", "aeoistasi")
_DATE = re.compile(
    r"(?=((?:19|20)\d\d([-/._]?)(?:1[0-2]|0[1-9])\2(?:3[01]|[12]\d|0[1-9])"
    r"|(?:3[01]|[12]\d|0?[1-9])([-/._]?)(?:1[0-2]|0?[1-9])\3(?:19|20)\d\d|(?:19|20)\d\d))"
)
_DATE_BITS, _YEAR_BITS = math.log2(365 * 200), math.log2(200)
# One more span means one more choice: of its kind and where it ends.
_SPAN_BITS = 2.0
SHORTEST_WORD, LONGEST_WORD, LONGEST_PERIOD = 3, 32, 32


def plain(text: str) -> str:
    """Lower case, with letters in place of the digits and signs that often stand for them."""
    return text.lower().translate(_LETTER_OF) if len(text.lower()) == len(text) else text.translate(_LETTER_OF)


def possible_words(text: str) -> set[str]:
    """Every part of the text that may be a word: 3 to 32 letters in a row."""
    words = set()
    for form in {text.lower(), plain(text)}:
        for run in re.findall(r"[a-z]{3,}", form):
            for i in range(len(run) - SHORTEST_WORD + 1):
                words.update(run[i:j] for j in range(i + SHORTEST_WORD, min(len(run), i + LONGEST_WORD) + 1))
    return words


def _neighbours() -> dict[str, set[str]]:
    place = {key: (r, c) for r, row in enumerate(_ROWS) for c, key in enumerate(row)}
    return {
        a: {b for b, (r, c) in place.items() if (r == x and abs(c - y) == 1) or (r - x, c - y) in {(1, 0), (1, -1), (-1, 0), (-1, 1)}}
        for a, (x, y) in place.items()
    }


_NEXT_TO = _neighbours()
_WALK_BITS, _STEP_BITS = math.log2(len(_NEXT_TO)), math.log2(6)


def _alphabet_bits(text: str) -> float:
    """Bits of one character, if any character of the classes in the text may come."""
    size = 0
    for pattern, letters in ((r"[0-9]", 10), (r"[a-f]", 6), (r"[g-z]", 20), (r"[A-F]", 6), (r"[G-Z]", 20), (r"[^0-9A-Za-z]", 33)):
        size += letters if re.search(pattern, text) else 0
    return math.log2(max(size, 2))


def _walks(lower: str):
    """(start, end) of runs of at least four neighbouring keys, from each start in the run."""
    start = 0
    for i in range(1, len(lower) + 1):
        if i == len(lower) or lower[i] not in _NEXT_TO.get(lower[i - 1], ()):
            yield from ((a, i) for a in range(start, i - 3))
            start = i


def _repeats(text: str):
    """(start, end, period) of the runs that repeat the characters just before them at least once."""
    for period in range(1, min(LONGEST_PERIOD, len(text) // 2) + 1):
        start = period
        for i in range(period, len(text) + 1):
            if i == len(text) or text[i] != text[i - period]:
                if i - start >= max(period, 2):
                    yield start, i, period
                start = i + 1


def guess_bits(text: str, counts: dict[str, int], total: int) -> float:
    """The least bits that describe ``text``; ``counts`` has the known words among
    ``possible_words``, and ``total`` is how many words were counted.  Empty text: 0."""
    n = len(text)
    spans: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    lower = text.lower() if len(text.lower()) == n else text
    leet, longest = plain(text), max(map(len, counts), default=0)
    for i in range(n - SHORTEST_WORD + 1):
        for j in range(i + SHORTEST_WORD, min(n, i + longest) + 1):
            word = lower[i:j] if lower[i:j] in counts else leet[i:j]
            if word in counts:
                capitals = 0 if text[i:j] == lower[i:j] else 1 if text[i + 1 : j] == lower[i + 1 : j] else j - i
                spans[i].append((j, math.log2(max(total, 1) / counts[word]) + capitals + (word != lower[i:j])))
    for found in _DATE.finditer(text):
        spans[found.start()].append((found.end(1), _YEAR_BITS if len(found[1]) == 4 else _DATE_BITS))
    for start, end in _walks(lower):
        spans[start].append((end, _WALK_BITS + (end - start - 1) * _STEP_BITS))
    for start, end, period in _repeats(text):
        spans[start].append((end, math.log2(LONGEST_PERIOD) + math.log2((end - start) / period + 1)))
    each = _alphabet_bits(text)
    best, any_characters = [0.0] + [math.inf] * n, math.inf
    for i in range(n):
        for end, bits in spans[i]:
            best[end] = min(best[end], best[i] + _SPAN_BITS + bits)
        any_characters = min(any_characters, best[i] + _SPAN_BITS) + each
        best[i + 1] = min(best[i + 1], any_characters)
    return best[n]
