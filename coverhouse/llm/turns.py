"""Cheapest edits that turn a damaged conversation into a well-formed one.

A conversation is well formed when it is empty, or has an optional system turn
followed by pairs of a user and an assistant turn. Its turns are symbols: the
role's initial and whether the turn is cut off, or one symbol for every turn
that has to go. ``COST`` has the price of each edit.

The costs to finish from each of the four states of a conversation form a short
vector. Less its smallest value, only a few dozen such vectors occur, whatever
the turns. So a table holds, for every block of ``BLOCK`` symbols and every
vector to its right, the vector to its left and what the block adds to the cost
(the method of the Four Russians). A conversation is read from its end by one
lookup a block. The edits are then followed from its start: each block is
expanded backward from the vector at its right, and of equally cheap edits the
one with the first letter is taken.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np

BLOCK = 4
COST = {"keep": 0, "rerole": 1, "delete": 2, "insert": 5, "cut_off": 5}

#: Symbol 0 has to go. The others are 1 + 2 * role + (1 if the turn is cut off).
ROLES = "sua?"
SYMBOLS = 1 + 2 * len(ROLES)

# States: nothing yet, after the system turn, after a user turn, after an assistant
# turn; so a turn of role r leads to state r + 1.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)  # by a turn of the only role that may follow, bar system
_LEAVE = (0, 2 * COST["insert"], COST["insert"], 0)  # what is missing at the end is inserted


def _row_edits(symbol: int, after: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of every edit of one turn, by its letter."""
    edits = {"D": (COST["delete"] + after[state], state)}
    if symbol:
        role, cut = divmod(symbol - 1, 2)
        target = _NEXT[state]
        if role + 1 == target or (role + 1, state) == (SYSTEM, START):
            edits["K"] = (COST["keep"] + COST["cut_off"] * cut + after[role + 1], role + 1)
        edits["R"] = (COST["rerole"] + COST["cut_off"] * cut + after[target], target)
    return edits


@functools.cache
def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to finish from each state in front of a turn, given those behind it."""
    costs = [min(c for c, _ in _row_edits(symbol, after, s).values()) for s in range(4)]
    for _ in range(3):  # turns may be inserted in front
        costs = [min(c, COST["insert"] + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


@functools.cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All vectors; by symbol and by block: the vector to the left and the cost."""
    vectors, number, step, added = [_LEAVE], {_LEAVE: 0}, [], []
    for vector in vectors:  # grows while it is read
        row = []
        for symbol in range(SYMBOLS):
            costs = _before(symbol, vector)
            low = tuple(c - min(costs) for c in costs)
            if low not in number:
                number[low] = len(vectors)
                vectors.append(low)
            row.append((number[low], min(costs)))
        step.append([r[0] for r in row])
        added.append([r[1] for r in row])
    step, added = np.array(step).T, np.array(added).T
    by_block, cost = step, added
    for _ in range(BLOCK - 1):  # put each symbol in front of the blocks so far
        cost = np.concatenate([cost + added[s][by_block] for s in range(SYMBOLS)])
        by_block = np.concatenate([step[s][by_block] for s in range(SYMBOLS)])
    return vectors, step, added, by_block, cost


@functools.cache
def _expand(symbols: tuple[int, ...], right: int, state: int) -> tuple[str, str, int]:
    """Edits of a few turns from a state, given the vector behind them; the new
    roles (``-`` where none is set); and the state that they lead to."""
    vectors, step, *_ = _tables()
    behind = list(itertools.accumulate(reversed(symbols), lambda v, s: int(step[s][v]), initial=right))[-2::-1]
    letters, roles = [], []
    for symbol, after in zip(symbols, behind):
        costs = _before(symbol, vectors[after])
        letter = "I"
        while letter == "I":
            options = _row_edits(symbol, vectors[after], state)
            options["I"] = (COST["insert"] + costs[_NEXT[state]], _NEXT[state])
            letter = min(e for e, (c, _) in options.items() if c == costs[state])
            state = options[letter][1]
            letters.append(letter)
            roles.append(ROLES[state - 1] if letter in "IR" else "-")
    return "".join(letters), "".join(roles), state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str, str]:
    """Cost, edits and new roles that repair one conversation.

    An edit is D, I, K or R (delete, insert, keep, new role). Of the cheapest
    ways the one whose letters come first in ASCII order is returned.
    """
    _, step, added, by_block, cost = _tables()
    odd = len(symbols) % BLOCK
    head, body = symbols[:odd].tolist(), symbols[odd:].reshape(-1, BLOCK)
    blocks = (body @ (SYMBOLS ** np.arange(BLOCK)[::-1])).tolist()
    vector, total, rights = 0, 0, []
    for block in reversed(blocks):
        rights.append(vector)
        total += int(cost[block, vector])
        vector = int(by_block[block, vector])
    letters, roles, state = _expand(tuple(head), vector, START) if odd else ("", "", START)
    for symbol in reversed(head):
        total += int(added[symbol, vector])
        vector = int(step[symbol, vector])
    total += _tables()[0][vector][START]
    edits, set_to = [letters], [roles]
    for block, right in zip(map(tuple, body.tolist()), reversed(rights)):
        letters, roles, state = _expand(block, right, state)
        edits.append(letters)
        set_to.append(roles)
    while _LEAVE[state]:
        state = _NEXT[state]
        edits.append("I")
        set_to.append(ROLES[state - 1])
    return total, "".join(edits), "".join(set_to)
