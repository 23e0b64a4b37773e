"""Text quality by logistic regression on hashed word n-grams, fitted with FTRL-Proximal.

Features are n-grams of words and of word forms (case, digits, closing signs, and
whether a word repeats the one before), hashed into a fixed number of weights and
valued by their share in the text. Weights are learned by follow-the-regularised-
leader updates (McMahan et al., "Ad Click Prediction", KDD 2013), which leave those of
uninformative n-grams at zero. A text's score is one sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudscope.llm.labelled import fitted, labelled_sample, scored
from fraudscope.llm.words import Words, mixed, word_pieces

BITS = 18
#: Labelled documents that the weights are learned from.
SAMPLE_ROWS = 8000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
#: A share of 1 counts as this much, which sets the pace of learning.
SCALE = 8.0

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3


def _forms(words: Words) -> np.ndarray:
    """A code per word for its look, not its letters."""
    kinds = _KIND[words.data]
    capitals = np.concatenate(([0], np.cumsum(kinds == 1)))
    digits = np.concatenate(([0], np.cumsum(kinds == 2)))
    first, last = words.data[words.starts], words.data[words.ends - 1]
    before_last = words.data[np.maximum(words.ends - 2, words.starts)]
    upper = capitals[words.ends] - capitals[words.starts]
    sign = np.where(_KIND[last] == 3, last, 0).astype(np.uint64)
    signs = np.where((_KIND[last] == 3) & (_KIND[before_last] == 3), before_last, 0).astype(np.uint64)
    repeats = np.r_[False, words.hashes[1:] == words.hashes[:-1]]
    flags = (_KIND[first] == 1) + 2 * (upper > 1) + 4 * (digits[words.ends] > digits[words.starts]) + 8 * repeats
    return sign | signs << np.uint64(8) | flags.astype(np.uint64) << np.uint64(16)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams as an array (words, kinds of n-gram), and the row of each word.

    N-grams run back from each word; those that would begin before the text are cut there.
    """
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    position = np.arange(len(row)) - words.first[:-1][row]
    columns = []
    for salt, codes, longest in ((1, words.hashes, 2), (2, mixed(_forms(words) + np.uint64(1)), 3)):
        gram = np.zeros_like(codes)
        for n in range(longest):
            back = np.zeros_like(codes)
            back[n:] = codes[: len(codes) - n]
            back[position < n] = 0
            gram = mixed(gram * np.uint64(31) + back + np.uint64(salt * 16 + n))
            columns.append((gram >> np.uint64(64 - BITS)).astype(np.int64))
    return np.stack(columns, axis=1), row


def _fit(texts: pa.Array, labels: np.ndarray) -> bytes:
    rows = []
    for words in word_pieces(texts):
        grams, row = features(words)
        cuts = words.first
        for i in range(len(words.counts)):
            at, n = np.unique(grams[cuts[i] : cuts[i + 1]], return_counts=True)
            rows.append((at, SCALE * n / max(1, words.counts[i])))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0
    weigh = lambda z, n: np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            w, bias = weigh(z[at], n[at]), -bias_z / ((BETA + np.sqrt(bias_n)) / ALPHA)
            error = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - labels[i]
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
            bias_z += error - (np.sqrt(bias_n + error * error) - np.sqrt(bias_n)) / ALPHA * bias
            bias_n += error * error
    bias = -bias_z / ((BETA + np.sqrt(bias_n)) / ALPHA)
    return np.append(weigh(z, n), bias).astype(np.float32).tobytes()


def quality_scores(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", folds: int = 5, held_out: int = 0, threshold: float = 0.3,
    sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id_col, held_out, score, predicted)`` per row: the probability that its text is labelled 1.

    Learns from at most ``sample_rows`` labelled rows outside the held-out fold. A text
    without words gets the base rate. Rows with equal texts get equal scores.
    Without any labelled row all scores are 0.5.
    """
    packed = fitted(labelled_sample(docs, labels, label_col, folds, held_out, sample_rows, id_col, text_col), _fit)
    model = np.frombuffer(packed, dtype=np.float32) if packed else np.zeros((1 << BITS) + 1, np.float32)

    def score(texts: pa.Array) -> np.ndarray:
        out = []
        for words in word_pieces(texts):
            grams, row = features(words)
            sums = np.bincount(row, weights=model[grams].sum(axis=1), minlength=len(words.counts))
            out.append(SCALE * sums / np.maximum(1, words.counts) + model[-1])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -35, 35))) if out else np.zeros(0)

    return scored(docs, score, folds, held_out, threshold, id_col, text_col)
