"""Cheapest edits that put a conversation's roles in order, solved for many conversations at once.

A message is one letter: s, u, a (system, user, assistant) or o (any other role), in upper
case if the message is cut off, or x if it has to go.  The roles are in order when they
read: maybe one system message, then user and assistant in turn, ending with assistant.

First a cost table is filled from the end of each conversation: the cost of finishing from
every message and every state (nothing yet, after system, after user, after assistant).
Then each node keeps the edits that lie on a cheapest path, and the nodes are ranked by
their alphabetically least edits: by one edit, then by 2, 4, 8 and so on, each time from
the ranks of the node and of the node that its pointer reaches, whose length doubles too.
Nodes of equal rank have equal edits, so one walk over the doubled pointers serves them all.
"""

from __future__ import annotations

import numpy as np

# An insertion or new role always makes the role that is due in the state.
_DUE = np.array([2, 2, 3, 2])
_FAR = 1 << 40
_END_COSTS = np.array([0, 4, 2, 0])
_DELETE, _INSERT, _REROLE, _CUT_OFF = 3, 2, 2, 1
_EDITS = np.frombuffer(b"\0DIKR", np.uint8)
_MADE = np.frombuffer(b"-sua", np.uint8)
# Long conversations are solved in pieces of so many messages, a few pieces at a time.
PIECE, MESSAGES_AT_ONCE = 4096, 1 << 17


def _letters(texts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(t.ljust(width, b"-") for t in texts), np.uint8).reshape(len(texts), width)


def _step_costs(letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every message: the cost of keeping it and the state after, by state; and of a new role."""
    role = letter | 0x20
    gone = role == ord("x")
    extra = np.where(gone, _FAR, np.where(letter < 0x60, _CUT_OFF, 0))
    made = np.select([role == ord("s"), role == ord("u"), role == ord("a")], [1, 2, 3], 0)
    after = np.broadcast_to(made[:, None], (len(letter), 4))
    fits = np.stack([(made == 1) | (made == 2), made == 2, made == 3, made == 2], axis=1)
    return np.where(fits, extra[:, None], _FAR), after, extra + _REROLE


def _cost_table(letters: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least cost from (piece, message, state) to the end of the piece and beyond."""
    pieces, width = letters.shape
    table = np.zeros((pieces, width + 1, 4), np.int64)
    every = np.arange(pieces)[:, None]
    for i in range(width, -1, -1):
        if i < width:
            later = table[:, i + 1]
            keep, after, rerole = _step_costs(letters[:, i])
            cost = np.minimum(later + _DELETE, keep + later[every, after])
            cost = np.minimum(cost, rerole[:, None] + later[:, _DUE])
            cost = np.minimum(cost, _INSERT + np.minimum(cost[:, _DUE], _INSERT + cost[:, _DUE[_DUE]]))
            table[:, i] = cost
        table[:, i] = np.where((sizes == i)[:, None], ends, table[:, i])
    return table


def _least_edits(letters, sizes, table, last) -> tuple[np.ndarray, np.ndarray]:
    """For every node, its first edit in the alphabetically least cheapest path, and where that leads."""
    pieces, width = letters.shape
    node = np.arange(table.size).reshape(table.shape)
    edit, then = np.zeros(table.shape, np.int64), node.copy()
    keep, after, rerole = _step_costs(letters.reshape(-1))
    shape = (pieces, width, 4)
    here, later, later_node = table[:, :-1], table[:, 1:], node[:, 1:]
    after = after.reshape(shape)
    options = [
        (1, _DELETE + later, later_node),
        (2, _INSERT + here[..., _DUE], node[:, :-1][..., _DUE]),
        (3, keep.reshape(shape) + np.take_along_axis(later, after, 2), np.take_along_axis(later_node, after, 2)),
        (4, rerole.reshape(pieces, width, 1) + later[..., _DUE], later_node[..., _DUE]),
    ]
    inside = (np.arange(width) < sizes[:, None])[..., None]
    for number, cost, target in reversed(options):
        best = inside & (cost == here)
        edit[:, :-1][best], then[:, :-1][best] = number, target[best]
    closing = np.flatnonzero(last)
    for state in (1, 2):
        edit[closing, sizes[closing], state] = 2
        then[closing, sizes[closing], state] = node[closing, sizes[closing], _DUE[state]]
    return edit.reshape(-1), then.reshape(-1)


def _rank(edit: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of the nodes by all their edits, and pointers over 1, 2, 4, ... edits."""
    rank, pointers = np.where(edit > 0, edit * 4 + (then & 3), 0), [then]
    while edit[pointers[-1]].any():
        pair = rank * (rank.max() + 1) + rank[pointers[-1]]
        rank = np.unique(pair, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    return rank, pointers


def _solve(texts: list[bytes], ends: np.ndarray, last: np.ndarray, first: np.ndarray, state: int):
    """Edits and made roles of each piece; ``state`` is where the first piece begins."""
    sizes = np.array([len(t) for t in texts])
    letters = _letters(texts, int(sizes.max()))
    table = _cost_table(letters, sizes, ends)
    edit, then = _least_edits(letters, sizes, table, last)
    rank, pointers = _rank(edit, then)
    starts = np.arange(len(texts))[:, None] * (table.shape[1] * 4) + np.arange(4)
    exits = pointers[-1][starts] & 3
    entries = np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        entries[i] = state = 0 if first[i] else state
        state = exits[i, state]
    chosen = starts[np.arange(len(texts)), entries]
    _, one, which = np.unique(rank[chosen], return_index=True, return_inverse=True)
    walk = chosen[one][:, None]
    for pointer in pointers[:-1]:
        walk = np.concatenate([walk, pointer[walk]], axis=1)
    edits, reached = edit[walk], then[walk] & 3
    made = np.where(edits == 1, 0, reached)
    found = []
    for row, roles in zip(edits, made, strict=True):
        n = int(np.count_nonzero(row))
        found.append((_EDITS[row[:n]].tobytes().decode(), _MADE[roles[:n]].tobytes().decode()))
    return [found[w] for w in which], table[np.arange(len(texts)), 0, entries], state


def _long(text: bytes):
    pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
    ends = np.empty((len(pieces), 4), np.int64)
    ends[-1] = _END_COSTS
    group = max(1, MESSAGES_AT_ONCE // PIECE // 4)
    # How each piece turns costs at its end into costs at its start, for all pieces but the first.
    for high in range(len(pieces), 1, -group):
        low = max(1, high - group)
        some = [p for p in pieces[low:high] for _ in range(4)]
        sizes = np.array([len(p) for p in some])
        unit = np.where(np.eye(4, dtype=bool), 0, _FAR)
        moves = _cost_table(_letters(some, int(sizes.max())), sizes, np.tile(unit, (high - low, 1)))[:, 0]
        for i in range(high - 1, low - 1, -1):
            ends[i - 1] = (moves[(i - low) * 4 : (i - low) * 4 + 4] + ends[i][:, None]).min(axis=0)
    state, cost = 0, None
    for low in range(0, len(pieces), group):
        some = pieces[low : low + group]
        numbers = np.arange(low, low + len(some))
        found, costs, state = _solve(some, ends[numbers], numbers == len(pieces) - 1, numbers == 0, state)
        cost = costs[0] if cost is None else cost
        yield from ((edits, made, int(cost)) for edits, made in found)


def least_edits(texts: list[str]):
    """Yield (index of the text, edits, made roles, cost of the whole text), in one or more pieces per text.

    ``edits`` has K (keep), R (new role), D (delete) and I (insert); ``made`` has for each
    edit the first letter of the role it leaves, or - for a deletion.  Of the cheapest
    edits, the alphabetically least are given.
    """
    coded = [t.encode() for t in texts]
    by_width: dict[int, list[int]] = {}
    for i, text in enumerate(coded):
        if len(text) > PIECE:
            yield from ((i, *part) for part in _long(text))
        else:
            by_width.setdefault(max(8, 1 << max(0, len(text) - 1).bit_length()), []).append(i)
    for width, members in by_width.items():
        at_once = max(1, MESSAGES_AT_ONCE // width)
        for low in range(0, len(members), at_once):
            some = members[low : low + at_once]
            ones = np.ones(len(some), bool)
            found, costs, _ = _solve([coded[i] for i in some], np.tile(_END_COSTS, (len(some), 1)), ones, ones, 0)
            yield from ((i, *f, int(c)) for i, f, c in zip(some, found, costs, strict=True))
