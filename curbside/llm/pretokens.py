"""Split whole texts into the pre-tokens of a byte-pair tokenizer, by array operations.

How a character counts (letter, number, white space or other) is the library's
decision: each character that occurs is tried out with it once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

from curbside.llm.words import span_hashes

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
#: What may follow an apostrophe within a pre-token, in the patterns of both kinds of tokenizer.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass
class Pretokens:
    """Pre-tokens of some pieces of text: their extents in ``codes`` (code points), hashes and pieces."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray

    def texts(self, numbers: np.ndarray) -> list[str]:
        return [self.codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(self.starts[numbers].tolist(), self.ends[numbers].tolist())]


class Splitter:
    """The pre-tokenizer of a tokenizer file.

    Two kinds are known: one keeps white space and joins a blank to the word
    behind it, the other drops white space and lets every number character stand alone.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._keeps_space = self._count("a ") == 2
        self._kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)

    def _count(self, text: str) -> int:
        return len(self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _kind(self, character: str) -> int:
        if not self._count(character):
            return SPACE
        for kind, sample in ((LETTER, "a"), (OTHER, "!")):
            if self._count(sample + character) == 1:
                return kind
        return SPACE if self._keeps_space and self._count("1" + character) > 1 else NUMBER

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        if (self._kinds[codes] == UNKNOWN).any():
            for code in np.unique(codes).tolist():
                if self._kinds[code] == UNKNOWN:
                    self._kinds[code] = self._kind(chr(code))
        return self._kinds[codes]

    def split(self, pieces: list[str]) -> Pretokens:
        """The pre-tokens of every piece, in order. No pre-token spans two pieces."""
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        offsets = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum([len(piece) for piece in pieces], out=offsets[1:])
        edge = np.zeros(len(codes) + 1, dtype=bool)
        edge[offsets] = True
        kind = self._kinds_of(codes)
        space = kind == SPACE
        cut = edge.copy()  # whether a pre-token starts here
        cut[1:-1] |= kind[1:] != kind[:-1]
        if self._keeps_space:
            # White space before a word: its last character stands apart, and a blank joins the word.
            last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:-1])
            cut[last] = True
            cut[last[codes[last] == 0x20] + 1] = False
        else:
            cut[:-1] |= kind == NUMBER
        for mark in np.flatnonzero((codes == 0x27) & cut[:-1] & cut[1:] & ~edge[1:]).tolist():
            follow = codes[mark + 1 : mark + 3].tobytes().decode("utf-32-le")
            for ending in ENDINGS:
                stop = mark + 1 + len(ending)
                if follow.startswith(ending) and not edge[mark + 1 : stop].any():
                    cut[mark + 1], cut[stop] = False, True
                    break
        starts = np.flatnonzero(cut)
        starts, ends = starts[:-1], starts[1:]
        if not self._keeps_space:
            kept = ~space[starts]
            starts, ends = starts[kept], ends[kept]
        return Pretokens(codes, starts, ends, span_hashes(codes, starts, ends), np.searchsorted(offsets, starts, side="right") - 1)


@dataclass
class Pieces:
    """Texts cut at the tokenizer's special strings. ``owner`` is the text of each piece;
    ``special`` holds the special token behind a piece, or -1."""

    texts: list[str]
    owner: np.ndarray
    special: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], tokenizer: Tokenizer) -> Pieces:
        names = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        pattern = re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True))) or "(?!)")
        pieces, owner, special = [], [], []
        for number, text in enumerate(texts):
            start = 0
            for match in pattern.finditer(text or ""):
                pieces.append(text[start : match.start()])
                owner.append(number)
                special.append(names[match[0]])
                start = match.end()
            pieces.append((text or "")[start:])
            owner.append(number)
            special.append(-1)
        return cls(pieces, np.array(owner, dtype=np.int64), np.array(special, dtype=np.int64))
