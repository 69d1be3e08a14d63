"""Double-array tries over sequences of 64-bit symbols, walked with numpy from all places of a text at once.

A state is a place in two arrays: its child for digit c lies at ``base + c``,
where ``check`` names the state it belongs to. Symbols are numbered in sorted
order and each number is walked as two digits, so no state has more than
``DIGITS`` children. No symbol is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGITS = 2048


@dataclass
class DoubleArray:
    symbols: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray  # which sequence ends at a state, or -1
    n_sequences: int
    longest: int

    def count(self, symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
        """How often each sequence stands in a text of places in ``symbols``, at every place where it does; -1 parts it."""
        known = np.minimum(np.searchsorted(self.symbols, symbols), len(self.symbols) - 1)
        known[self.symbols[known] != symbols] = -1
        number = np.append(np.append(known, -1)[text], np.full(self.longest, -1))
        place = np.flatnonzero(number >= 0)
        state = np.zeros(len(place), np.int32)
        found = np.zeros(self.n_sequences, np.int64)
        for level in range(self.longest):
            goes_on = number[place + level] >= 0
            place, state = place[goes_on], state[goes_on]
            for digit_of in (np.floor_divide, np.remainder):
                child = self.base[state] + digit_of(number[place + level], DIGITS)
                there = self.check[child] == state
                place, state = place[there], child[there]
            ended = self.accepts[state]
            found += np.bincount(ended[ended >= 0], minlength=self.n_sequences)
        return found


def build(sequences: np.ndarray) -> DoubleArray:
    """The trie of distinct sequences, one a row, filled up with 0."""
    symbols = np.unique(sequences[sequences != 0])
    numbers = np.where(sequences != 0, np.searchsorted(symbols, sequences), -1)
    node = np.zeros(len(sequences), np.int64)
    parents, digits, n_nodes = [], [], 1
    for level in numbers.T:
        go_on = level >= 0
        for digit_of in (np.floor_divide, np.remainder):
            edges, own = np.unique(node[go_on] * DIGITS + digit_of(level[go_on], DIGITS), return_inverse=True)
            parents.append(edges // DIGITS)
            digits.append(edges % DIGITS)
            node[go_on] = n_nodes + own
            n_nodes += len(edges)
    parent, digit = np.concatenate(parents), np.concatenate(digits)
    base = _place(parent, digit, n_nodes)
    state = np.concatenate([[0], base[parent] + digit])
    size = max(int(base.max()), int(state.max())) + DIGITS
    trie = DoubleArray(symbols, np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32),
                       len(sequences), sequences.shape[1])
    trie.base[state] = base
    trie.check[state[1:]] = state[parent]
    trie.accepts[state[node]] = np.arange(len(sequences))
    return trie


def _place(parent: np.ndarray, digit: np.ndarray, n_nodes: int) -> np.ndarray:
    """A base for every node such that no two children share a place.

    All nodes try random bases at once, those with many children first; a node
    that keeps finding places taken gets new ones at the end.
    """
    rng = np.random.default_rng(0)
    base = np.zeros(n_nodes, np.int64)
    end = 4 * len(parent) + DIGITS
    taken = np.zeros(end, bool)
    taken[0] = True
    n_children = np.bincount(parent, minlength=n_nodes)[parent]
    above = np.inf
    for least in (512, 128, 32, 8, 2, 1):
        now = (n_children >= least) & (n_children < above)
        above, p, d = least, parent[now], digit[now]
        for _ in range(20):
            if len(p) == 0:
                break
            nodes, own = np.unique(p, return_inverse=True)
            tried = rng.integers(1, end - DIGITS + 1, len(nodes))
            places = tried[own] + d
            clash = np.ones(len(p), bool)
            clash[np.unique(places, return_index=True)[1]] = False
            clash |= taken[places]
            free = np.bincount(own, clash) == 0
            base[nodes[free]] = tried[free]
            taken[places[free[own]]] = True
            p, d = p[~free[own]], d[~free[own]]
        nodes = np.unique(p)
        base[nodes] = end + DIGITS * np.arange(len(nodes))
        end += DIGITS * len(nodes)
        taken = np.append(taken, np.zeros(end - len(taken), bool))
        taken[base[p] + d] = True
    return base
