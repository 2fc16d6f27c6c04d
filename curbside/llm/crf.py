"""A linear-chain conditional random field over the words of texts.

Words get labels; neighbouring labels influence each other through learned
transitions. Forward and backward passes run over many stretches of words at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbside.llm.words import ALPHANUMERIC, Texts, slices, span_hashes

#: Words that are labelled together; a longer text is cut into stretches of this size.
STRETCH = 64
#: Bits of a feature's number.
BITS = 17
_AFFIXES = (2, 3, 4, 6, 8)


@dataclass
class Words:
    """The words of some texts, with their distinct forms, each form's features, and hashes of its beginnings
    (``stems``: the whole form first)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    form: np.ndarray
    hashes: np.ndarray
    features: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Words:
        """Features of a form: the word itself, its first and last bytes, and its first inner n-grams."""
        starts, ends, first = texts.runs(ALPHANUMERIC[texts.data])
        hashes, at, form = np.unique(span_hashes(texts.lower, starts, ends), return_index=True, return_inverse=True)
        a, b = starts[at], ends[at]
        spans = [(a, b), *((a, np.minimum(a + k, b)) for k in _AFFIXES), *((np.maximum(b - k, a), b) for k in _AFFIXES)]
        spans += [(np.minimum(a + k, b), np.minimum(a + k + 3, b)) for k in (1, 2, 3, 4)]
        found = span_hashes(texts.lower, np.concatenate([s for s, _ in spans]), np.concatenate([e for _, e in spans]))
        place = np.repeat(np.arange(len(spans), dtype=np.uint64), len(a))
        # The kind of n-gram matters for affixes, not the place of inner ones.
        place[place > 2 * len(_AFFIXES)] = 2 * len(_AFFIXES) + 1
        mixed = (found + place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        features = (mixed >> np.uint64(64 - BITS)).astype(np.int32).reshape(len(spans), len(a)).T
        return cls(starts, ends, first, form, hashes, features, found.reshape(len(spans), len(a))[: 1 + len(_AFFIXES)])


    @classmethod
    def of_sample(cls, texts: list[str]) -> Words:
        """The words of a sample, read in slices to save memory. Places count within their slice."""
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts = [cls.of(Texts.of(part["text"])) for part in slices([batch])] or [cls.of(Texts.of(batch["text"]))]
        hashes, at, number = np.unique(np.concatenate([part.hashes for part in parts]), return_index=True, return_inverse=True)
        forms = np.cumsum([0, *(len(part.hashes) for part in parts)])
        before = np.cumsum([0, *(len(part.form) for part in parts)])
        return cls(
            np.concatenate([part.starts for part in parts]), np.concatenate([part.ends for part in parts]),
            np.concatenate([[0], *(part.first[1:] + shift for part, shift in zip(parts, before))]),
            number[np.concatenate([part.form + shift for part, shift in zip(parts, forms)])], hashes,
            np.concatenate([part.features for part in parts])[at], np.concatenate([part.stems for part in parts], axis=1)[:, at])


@dataclass
class Lexicon:
    """Words (sorted hashes) that are typical of a label."""

    hashes: np.ndarray
    labels: np.ndarray

    def look_up(self, hashes: np.ndarray, missing: int) -> np.ndarray:
        """The label of each word, or ``missing``."""
        if not len(self.hashes):
            return np.full(len(hashes), missing)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.labels[at], missing)

    @classmethod
    def learn(cls, words: Words, keys: np.ndarray, text_labels: np.ndarray, labels: int, least_texts: int = 5, share: float = 0.7) -> Lexicon:
        """Keys of word forms (the forms' hashes, or those of a part of them) that occur in ``least_texts`` texts or more of one label, which has ``share`` of their occurrences
        after weighting all labels alike."""
        owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        distinct, number = np.unique(keys, return_inverse=True)
        pairs = np.unique(number[words.form] * np.int64(len(text_labels)) + owner)
        key, label = pairs // len(text_labels), text_labels[pairs % len(text_labels)]
        counts = np.bincount(key * labels + label, minlength=len(distinct) * labels).reshape(-1, labels)
        rates = (counts + 0.1) / np.maximum(np.bincount(text_labels, minlength=labels), 1)
        best = rates.argmax(axis=1)
        rows = np.arange(len(best))
        typical = (counts[rows, best] >= least_texts) & (rates[rows, best] >= share * rates.sum(axis=1))
        return cls(distinct[typical], best[typical])


@dataclass
class ChainModel:
    """Weights of features, lexicon labels and transitions for each label."""

    weights: np.ndarray
    of_lexicon: np.ndarray
    transitions: np.ndarray
    lexicon: Lexicon

    def scores(self, words: Words) -> np.ndarray:
        """Emission score of each distinct form and label."""
        total = self.of_lexicon[self.lexicon.look_up(words.hashes, len(self.of_lexicon) - 1)]
        for column in words.features.T:
            total = total + self.weights[column]
        return total

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each label for each word."""
        return _forward_backward(self.scores(words)[words.form], self.transitions, *_stretches(words.first))[0]


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches into which the texts' words are cut, largest first."""
    counts = np.diff(first)
    parts = -(-counts // STRETCH)
    number = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(first[:-1], parts) + number * STRETCH
    sizes = np.minimum(np.repeat(first[1:], parts) - starts, STRETCH)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def _forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all words, and the expected number of each transition."""
    chance = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    step = np.exp(transitions)
    ahead, result, expected = np.empty_like(chance), np.empty_like(chance), np.zeros_like(step)
    longest = int(sizes[0]) if len(sizes) else 0
    going = [int(np.searchsorted(-sizes, -at, side="left")) for at in range(longest + 1)]
    for at in range(longest):
        here = starts[: going[at]] + at
        value = chance[here] * (ahead[here - 1] @ step if at else 1)
        ahead[here] = value / value.sum(axis=1, keepdims=True)
    behind = np.ones((len(starts), scores.shape[1]))
    for at in range(longest - 1, -1, -1):
        here = starts[: going[at]] + at
        value = ahead[here] * behind[: going[at]]
        result[here] = value / value.sum(axis=1, keepdims=True)
        if at:
            later = chance[here] * behind[: going[at]]
            before = ahead[here - 1]
            reached = later @ step.T
            total = (before * reached).sum(axis=1, keepdims=True)
            expected += step * ((before / total).T @ later)
            behind[: going[at]] = reached / reached.sum(axis=1, keepdims=True)
    return result, expected


def fit(words: Words, tags: np.ndarray, lexicon: Lexicon, labels: int, epochs: int = 3, batch: int = 400, rate: float = 0.3, decay: float = 1e-5, seed: int = 7) -> ChainModel:
    """Learn to tag words, by gradient steps on the conditional likelihood of whole stretches.

    ``batch`` stretches make a step; steps shrink with the gradients seen so far.
    """
    model = ChainModel(np.zeros((1 << BITS, labels)), np.zeros((labels + 1, labels)), np.zeros((labels, labels)), lexicon)
    parts = [model.weights, model.of_lexicon, model.transitions]
    seen = [np.full(part.shape, 1e-2) for part in parts]
    known = lexicon.look_up(words.hashes, labels)
    starts, sizes = _stretches(words.first)
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        order = draw.permutation(len(starts))
        for begin in range(0, len(order), batch):
            chosen = np.sort(order[begin : begin + batch])
            size = sizes[chosen]
            ends = np.cumsum(size)
            places = np.repeat(starts[chosen] - ends + size, size) + np.arange(int(ends[-1]))
            form, tag = words.form[places], tags[places]
            features = words.features[form]
            scores = model.weights[features].sum(axis=1) + model.of_lexicon[known[form]]
            marginals, expected = _forward_backward(scores, model.transitions, ends - size, size)
            off = np.eye(labels)[tag] - marginals
            flat = features.ravel()
            inner = np.ones(len(tag), dtype=bool)
            inner[ends - size] = False
            follow = np.flatnonzero(inner)
            moved = np.bincount(tag[follow - 1] * labels + tag[follow], minlength=labels * labels).reshape(labels, labels)
            slopes = [
                np.stack([np.bincount(flat, weights=np.repeat(column, features.shape[1]), minlength=1 << BITS) for column in off.T], axis=1),
                np.stack([np.bincount(known[form], weights=column, minlength=labels + 1) for column in off.T], axis=1),
                moved - expected,
            ]
            for part, slope, total in zip(parts, slopes, seen):
                slope = slope / len(chosen) - decay * part
                total += slope**2
                part += rate * slope / np.sqrt(total)
    return model
