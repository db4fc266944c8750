"""Cheapest edits against a search over every path."""

import heapq
import random

from kardia.llm import edit_paths
from kardia.llm.edit_paths import least_edits


def brute_force(letters):
    """Best-first search by (cost, edits); states: nothing yet, after system, user, assistant."""
    heap, done = [(0, "", "", 0, "")], set()
    while heap:
        cost, edits, made, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(letters) and state in ("", "a"):
            return edits, made, cost
        due = "a" if state == "u" else "u"
        steps = [(2, "I", due, i, due)]
        if i < len(letters):
            letter, cut = letters[i].lower(), letters[i].isupper()
            steps.append((3, "D", "-", i + 1, state))
            if letter != "x":
                steps.append((2 + cut, "R", due, i + 1, due))
                if letter == due or (letter == "s" and state == ""):
                    steps.append((int(cut), "K", letter, i + 1, letter))
        for more, edit, role, j, after in steps:
            heapq.heappush(heap, (cost + more, edits + edit, made + role, j, after))


def solve(texts):
    found = [["", "", None] for _ in texts]
    for i, edits, made, cost in least_edits(texts):
        found[i][0] += edits
        found[i][1] += made
        found[i][2] = cost if found[i][2] is None else found[i][2]
    return [tuple(f) for f in found]


def random_letters(draw, longest):
    return "".join(draw.choice("suaUAoxSO" + "ua" * 4) for _ in range(draw.randrange(longest)))


def test_equals_search():
    draw = random.Random(4)
    texts = ["", "s", "x", "a", "ssuA", "ua" * 40] + [random_letters(draw, 14) for _ in range(1500)]
    for text, found in zip(texts, solve(texts), strict=True):
        assert found == brute_force(text), text


def test_long_conversations_in_pieces(monkeypatch):
    draw = random.Random(5)
    texts = [random_letters(draw, 400) for _ in range(40)]
    whole = solve(texts)
    monkeypatch.setattr(edit_paths, "PIECE", 7)
    monkeypatch.setattr(edit_paths, "MESSAGES_AT_ONCE", 60)
    assert solve(texts) == whole
    assert whole[:8] == [brute_force(t) for t in texts[:8]]
