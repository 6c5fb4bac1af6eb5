"""Hashed word features and the online linear learner behind the text classifiers.

Everything here runs inside Python tasks on one batch of texts at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers that keep pairs, skip-pairs and single words apart.
PAIR, SKIP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


class WordCodes(dict):
    """Remembers a 64-bit code per word; forgets all of them when it holds ``limit``.

    Forgetting bounds the memory of a worker and changes no code.
    """

    def __init__(self, code, limit: int = 200_000):
        super().__init__()
        self.code, self.limit = code, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def buckets(codes: np.ndarray, bits: int) -> np.ndarray:
    return ((codes * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def ngram_buckets(text: str, codes: WordCodes, bits: int) -> np.ndarray:
    """Buckets of the text's words, adjacent word pairs and pairs with one word skipped."""
    h = codes.of(WORD.findall(text.lower()))
    return buckets(np.concatenate([h, h[:-1] * PAIR + h[1:], h[:-2] * SKIP + h[2:]]), bits)


@dataclass
class LinearModel:
    """The non-zero weights of a logistic scorer over ``2**bits`` hashed features."""

    bits: int
    index: np.ndarray
    weight: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        w = np.zeros(1 << self.bits, np.float32)
        w[self.index] = self.weight
        return w


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class FtrlProximal:
    """Follow-the-regularised-leader logistic regression (McMahan et al., 2013).

    Every coordinate has its own learning rate, which falls with the squared
    gradients it has seen; ``l1`` keeps coordinates without steady evidence at
    exactly zero. The bias is not regularised.
    """

    def __init__(self, bits: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2, self.bits = alpha, beta, l1, l2, bits
        self.z, self.n = np.zeros(1 << bits), np.zeros(1 << bits)
        self.bias_z = self.bias_n = 0.0

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        active = np.abs(z) > self.l1
        return np.where(active, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def bias(self) -> float:
        return -self.bias_z * self.alpha / (self.beta + self.bias_n**0.5)

    def learn(self, at: np.ndarray, x, y: float) -> None:
        """One example: distinct features ``at`` with values ``x`` and a target between 0 and 1."""
        w, b = self.weights(at), self.bias()
        error = sigmoid(float(np.sum(w * x)) + b) - y
        g = error * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g
        self.bias_z += error - ((self.bias_n + error**2) ** 0.5 - self.bias_n**0.5) / self.alpha * b
        self.bias_n += error**2

    def model(self) -> LinearModel:
        w = self.weights(slice(None))
        index = np.flatnonzero(w)
        return LinearModel(self.bits, index, w[index].astype(np.float32), self.bias())
