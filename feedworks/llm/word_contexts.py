"""Bit predictors across words, mixed: how likely a text's next word starts as it does.

The first two bytes of a word put it into one of 64 classes, cut in alphabetical order so that each
holds about as much of the training text. A class is six bits, and every bit is predicted from
hashed contexts of the words before: their classes, one by one and in pairs, and the last whole word.
The predictors tell how often a 1 followed in the training texts. Weights, chosen by the bit's place
and by how well the hashed contexts are known, mix them in the logistic domain; a table refines the
mixed probability by what came true.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedworks.llm.words import Words

CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
SINGLE = 3
HASHED = 2
HASH_BITS = 12
PREDICTORS = SINGLE + HASHED
ROWS = SINGLE * CLASSES + (HASHED << HASH_BITS)
LEVELS, BINS = 9, 33
_SPACE = 0x20


@dataclass
class Tokens:
    """Class and whole-word hash of every token; an end follows the words of each text."""

    classes: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray


def first_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first two bytes of words in lower case as one number; a space closes a word."""
    lower = np.arange(256)
    lower[ord("A"):ord("Z") + 1] += 32
    second = np.where(ends - starts > 1, data[np.minimum(starts + 1, len(data) - 1)], _SPACE)
    return lower[data[starts]] * 256 + lower[second]


END = _SPACE * 256


def tokens(data: np.ndarray, words: Words, classes: np.ndarray) -> Tokens:
    """The tokens of a batch of texts; ``classes`` maps first bytes to their class."""
    n, sizes = len(words.first) - 1, np.diff(words.first)
    text = np.repeat(np.arange(n), sizes + 1)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(n), sizes)
    found = np.full(len(text), classes[END], dtype=np.int64)
    hashes = np.zeros(len(text), dtype=np.uint64)
    if len(at):
        found[at], hashes[at] = classes[first_bytes(data, words.starts, words.ends)], words.hashes
    begins = words.first[:-1] + np.arange(n)
    return Tokens(found, hashes, text, np.arange(len(text)) - begins[text])


def _before(values: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[k:] = values[:-k]
    out[place < k] = 0
    return out


def rows(seen: Tokens) -> np.ndarray:
    """Per predictor, the row of each token's context in the table of counts."""
    earlier = [_before(seen.classes, seen.place, k) for k in range(1, SINGLE + 1)]
    pair = (earlier[0] * CLASSES + earlier[1] + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashed = [(one * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(64 - HASH_BITS)
              for one in (pair, _before(seen.hashes, seen.place, 1))]
    return np.stack([one + k * CLASSES for k, one in enumerate(earlier)]
                    + [one.astype(np.int64) + SINGLE * CLASSES + (k << HASH_BITS) for k, one in enumerate(hashed)])


def count(seen: Tokens) -> np.ndarray:
    """How often each class follows each context: ROWS x CLASSES, flat."""
    return np.bincount((rows(seen) * CLASSES + seen.classes).ravel(), minlength=ROWS * CLASSES)


def tree(counts: np.ndarray) -> np.ndarray:
    """Counts below every node of the classes' binary tree; node i leads to 2 i (bit 0) and 2 i + 1."""
    out = np.zeros((ROWS, 2 * CLASSES), dtype=np.float32)
    out[:, CLASSES:] = counts.reshape(ROWS, CLASSES)
    for bit in reversed(range(CLASS_BITS)):
        size = 1 << bit
        out[:, size:2 * size] = out[:, 2 * size:4 * size:2] + out[:, 2 * size + 1:4 * size:2]
    return out


def _pieces(seen: Tokens, totals: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens in pieces whose arrays stay in the processor's cache: their contexts' offsets, their
    classes, and a level that tells how often each hashed context was seen."""
    contexts = rows(seen)
    for at in range(0, len(seen.classes), 8192):
        piece = slice(at, at + 8192)
        own = contexts[:, piece]
        known = totals.take(own[SINGLE:])
        level = (known > 3).astype(np.int64) + (known > 30)
        yield piece, own * (2 * CLASSES), seen.classes[piece], level[0] * 3 + level[1]


def _mixed(logits: np.ndarray, weights: np.ndarray, level: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("pn,pn->n", logits, weights.take(level, axis=1)), -15, 15)


def start() -> tuple[np.ndarray, np.ndarray]:
    """Weights (place, predictor, level) and refinement (place, level, bin) before any text was seen."""
    refined = 1 / (1 + np.exp(-np.linspace(-16, 16, BINS)))
    return (np.full((CLASS_BITS, PREDICTORS, LEVELS), 0.3, dtype=np.float32),
            np.tile(refined.astype(np.float32), (CLASS_BITS, LEVELS, 1)))


class Fit:
    """Mixing weights and refinement, learned online piece by piece."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.totals = nodes.ravel(), nodes[:, 1].copy()
        self.weights, refined = start()
        self.speed = np.full(self.weights.shape, 1e-3, dtype=np.float32)
        self.hits, self.trials = refined * 20.0, np.full(refined.shape, 20.0)

    def learn(self, seen: Tokens) -> None:
        """Predict every bit from the counts without its own, then adapt."""
        for _, offsets, classes, level in _pieces(seen, self.totals):
            of_level = (np.arange(LEVELS)[:, None] == level).astype(np.float32)
            sizes = of_level.sum(axis=1) + 1
            for place in range(CLASS_BITS):
                down = (classes | CLASSES) >> (CLASS_BITS - 1 - place)
                bit = (down & 1).astype(np.float32)
                took = self.nodes.take(offsets + down) - np.float32(0.6)
                other = self.nodes.take(offsets + (down ^ 1)) + np.float32(0.4)
                # The logit of a 1: the branch taken, without this token, against the other one.
                logits = np.log(took / other) * (2 * bit - 1)
                logit = _mixed(logits, self.weights[place], level)
                cell = level * BINS + ((logit + 16) * np.float32((BINS - 1) / 32) + np.float32(0.5)).astype(np.int64)
                self.hits[place] += np.bincount(cell, bit, minlength=LEVELS * BINS).reshape(LEVELS, BINS)
                self.trials[place] += np.bincount(cell, minlength=LEVELS * BINS).reshape(LEVELS, BINS)
                slope = logits @ (of_level * (bit - 1 / (1 + np.exp(-logit)))).T / sizes
                self.speed[place] = 0.95 * self.speed[place] + 0.05 * slope ** 2
                self.weights[place] += 0.01 * slope / np.sqrt(self.speed[place] + 1e-8)


@dataclass
class Mixed:
    """What scoring needs: the logit of every node, how often a context was seen, weights, refinement."""

    logits: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    @staticmethod
    def of(nodes: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> Mixed:
        logits = np.zeros(nodes.shape, dtype=np.float32)
        logits[:, 1:CLASSES] = np.log((nodes[:, 3::2] + 0.4) / (nodes[:, 2::2] + 0.4))
        return Mixed(logits.ravel(), nodes[:, 1].copy(), weights, refined.astype(np.float32))

    def score(self, seen: Tokens) -> np.ndarray:
        """Natural-log probability of every token's class, given the words before it."""
        total = np.zeros(len(seen.classes))
        for piece, offsets, classes, level in _pieces(seen, self.totals):
            likely = np.ones(len(classes))
            for place in range(CLASS_BITS):
                node = (classes | CLASSES) >> (CLASS_BITS - place)
                logit = _mixed(self.logits.take(offsets + node), self.weights[place], level)
                at = (logit + 16) * np.float32((BINS - 1) / 32)
                low = at.astype(np.int64)
                share, cell, refined = at - low, level * BINS + low, self.refined[place].ravel()
                one = 0.5 / (1 + np.exp(-logit)) + 0.5 * (refined.take(cell) * (1 - share) + refined.take(cell + 1) * share)
                bit = (classes >> (CLASS_BITS - 1 - place)) & 1
                likely *= np.abs(1 - bit - one).clip(1e-9)
            total[piece] = np.log(likely)
        return total
