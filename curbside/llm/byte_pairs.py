"""Exact byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a word ends in one certain token. A token can be
that last one if it matches the end of the prefix and stays apart from the last
token of what precedes it. An automaton over the vocabulary gives the matches,
longest first, and a test of the two tokens' merge histories tells whether they
stay apart. The stored last tokens, followed backwards, are the encoding.

Many words are encoded at once, one position of each at a time.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

import numpy as np

#: Characters that stand for the 256 bytes in vocabularies: printable ones for themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

NEVER = 1 << 30
#: Cells (words times positions) that are worked on at once.
CELLS = 1 << 21


@dataclass
class PairTables:
    """A byte-pair vocabulary as arrays.

    Symbols are the bytes, 256 higher at the end of a word. ``edges`` (state * 512 + symbol, sorted) lead to
    the ``targets`` of the automaton; ``fallback`` is the state of the longest proper suffix, ``match`` the longest
    token that ends in a state, ``shorter`` the next token that ends a token. ``pairs`` (left * size + right, sorted)
    merge at ``pair_rank``. A merged token has its parts in ``left`` and ``right`` and its ``rank``; others have rank -1.
    """

    edges: np.ndarray
    targets: np.ndarray
    fallback: np.ndarray
    match: np.ndarray
    shorter: np.ndarray
    length: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray

    @classmethod
    def load(cls, path: str) -> PairTables:
        """Read a tokenizer file whose byte-pair model marks the ends of words."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        size = max(vocabulary.values()) + 1
        left, right, rank, length = (np.full(size, fill, dtype=np.int64) for fill in (-1, -1, -1, 0))
        merges = []
        for order, (one, two) in enumerate(model["merges"]):
            token = vocabulary[one + two]
            merges.append((vocabulary[one] * size + vocabulary[two], order))
            left[token], right[token], rank[token] = vocabulary[one], vocabulary[two], order
        merged = rank >= 0
        if (np.maximum(rank[left[merged]], rank[right[merged]]) >= rank[merged]).any():
            raise ValueError("a merge comes before the merges that make its parts")
        merges.sort()

        states: list[dict[int, int]] = [{}]
        own = [-1]
        for text, token in vocabulary.items():
            ends = text.endswith(suffix) and len(text) > len(suffix)
            symbols = [BYTE_OF[c] for c in (text[: -len(suffix)] if ends else text)]
            symbols[-1] += 256 * ends
            length[token] = len(symbols)
            state = 0
            for symbol in symbols:
                if symbol not in states[state]:
                    states[state][symbol] = len(states)
                    states.append({})
                    own.append(-1)
                state = states[state][symbol]
            own[state] = token
        fallback, match, shorter = [0] * len(states), list(own), np.full(size, -1, dtype=np.int64)
        waiting = deque(states[0].values())
        while waiting:
            state = waiting.popleft()
            back = match[fallback[state]]
            if own[state] >= 0:
                shorter[own[state]] = back
            else:
                match[state] = back
            for symbol, target in states[state].items():
                behind = fallback[state]
                while behind and symbol not in states[behind]:
                    behind = fallback[behind]
                fallback[target] = states[behind].get(symbol, 0)
                waiting.append(target)
        edges = sorted((state * 512 + symbol, target) for state, out in enumerate(states) for symbol, target in out.items())
        return cls(*np.array(edges).T.copy(), np.array(fallback), np.array(match), shorter, length, *np.array(merges).T.copy(), left, right, rank)

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The automaton's next states."""
        state = state.copy()
        result = np.zeros(len(state), dtype=np.int64)
        waiting = np.arange(len(state))
        while len(waiting):
            key = state[waiting] * 512 + symbol[waiting]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[at] == key
            result[waiting[hit]] = self.targets[at[hit]]
            waiting = waiting[~hit & (state[waiting] > 0)]
            state[waiting] = self.fallback[state[waiting]]
        return result

    def apart(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether neighbouring tokens stay two tokens.

        Undoes the merges that made both, latest first. At each point the symbols on both sides
        of the border would have merged if their pair comes before the merge that was just
        undone; of equal pairs, the left one merges first.
        """
        size = len(self.rank)
        result = np.ones(len(one), dtype=bool)
        waiting = np.arange(len(one))
        one, two = one.copy(), two.copy()
        until_one, until_two = np.full(len(one), NEVER), np.full(len(one), NEVER)
        while len(waiting):
            key = one * size + two
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            when = np.where(self.pairs[at] == key, self.pair_rank[at], NEVER)
            joined = (when < until_one) & (when <= until_two) & (when < NEVER)
            result[waiting[joined]] = False
            made_one, made_two = self.rank[one], self.rank[two]
            go = ~joined & (np.maximum(made_one, made_two) >= 0)
            undo_one = made_one > made_two
            until_one, until_two = np.where(undo_one, made_one, until_one)[go], np.where(undo_one, until_two, made_two)[go]
            one, two = np.where(undo_one, self.right[one], one)[go], np.where(undo_one, two, self.left[two])[go]
            waiting = waiting[go]
        return result

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and the number of tokens of each."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        counts = np.zeros(len(words), dtype=np.int64)
        parts, begin = [], 0
        while begin < len(order):
            chosen = order[begin : begin + max(1, CELLS // max(int(sizes[order[begin]]), 1))]
            begin += len(chosen)
            ids, counts[chosen] = self._encode_block([words[k] for k in chosen.tolist()], sizes[chosen])
            parts.append(ids)
        ids = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        # Back from the order by length to the order of the words.
        starts = np.zeros(len(words), dtype=np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[expand(starts, counts)], counts

    def _encode_block(self, words: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that are sorted by falling size."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        data[(starts + sizes - 1)[sizes > 0]] += 256
        last = np.full((int(sizes[0]) + 1, len(words)), -1, dtype=np.int32)
        state = np.zeros(len(words), dtype=np.int64)
        for at in range(int(sizes[0])):
            going = int(np.searchsorted(-sizes, -at, side="left"))  # words longer than ``at``
            state = self._step(state[:going], data[starts[:going] + at])
            token, waiting = self.match[state], np.arange(going)
            while len(waiting):
                before = last[at + 1 - self.length[token], waiting].astype(np.int64)
                fits = before < 0
                fits[~fits] = self.apart(before[~fits], token[~fits])
                last[at + 1, waiting[fits]] = token[fits]
                token, waiting = self.shorter[token[~fits]], waiting[~fits]
        place, steps, waiting = sizes.copy(), [], np.flatnonzero(sizes > 0)
        counts = np.zeros(len(words), dtype=np.int64)
        while len(waiting):
            token = last[place[waiting], waiting]
            steps.append((waiting, token))
            counts[waiting] += 1
            place[waiting] -= self.length[token]
            waiting = waiting[place[waiting] > 0]
        ids = np.zeros(int(counts.sum()), dtype=np.int64)
        ends = np.cumsum(counts)
        for back, (word, token) in enumerate(steps):
            ids[ends[word] - 1 - back] = token
        return ids, counts


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for each start and count, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
