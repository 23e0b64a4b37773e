"""Toxicity of documents by a bidirectional gated recurrent network over overlapping windows.

Each word enters as the evidence that its hash and its character n-grams give in
labelled texts. Two recurrent passes read every window of words, attention pools
their states, and a document is as toxic as its worst window, so a short passage in a
very long text counts. The network is trained in numpy: in each round every training
document is represented by its worst windows under the weights so far.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudscope.llm.labelled import fitted, labelled_sample, scored
from fraudscope.llm.words import _BASE, _BASE_INVERSE, _BYTE_HASH, Words, _power, mixed, word_pieces

#: Labelled documents that the network learns from.
SAMPLE_ROWS = 4000
BITS = 18
#: Bytes of the character n-grams inside a word, whose start is marked.
CHARS = (4, 6, 8)
WINDOW, STRIDE = 24, 12
HIDDEN = 8
INPUTS = 1 + len(CHARS)
ROUNDS, BATCH, RATE = 8, 64, 0.03
#: Documents' worth of prior belief in an n-gram's evidence.
PRIOR = 3.0


def _grams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For the words and for each size of character n-gram: hashed n-grams, and where each word's begin."""
    out = [((words.hashes >> np.uint64(64 - BITS)).astype(np.int64), np.arange(len(words.hashes)))]
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_HASH[words.data] * _power(_BASE, len(words.data)), out=sums[1:])
    back = _power(_BASE_INVERSE, len(words.data) + 1)
    lengths = words.ends - words.starts
    for n in CHARS:
        counts = np.maximum(1, lengths - n + 1)
        begins = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) - np.repeat(begins - words.starts, counts)
        h = (sums[np.minimum(at + n, np.repeat(words.ends, counts))] - sums[at]) * back[at]
        h[begins] += np.uint64(n)  # an n-gram at the start of a word differs from the same one inside
        out.append(((mixed(h) >> np.uint64(64 - BITS)).astype(np.int64), begins))
    return out


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (among all words), length and row of the windows that cover every text with overlap."""
    each = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    row = np.repeat(np.arange(len(counts)), each)
    k = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = (np.cumsum(counts) - counts)[row] + k * STRIDE
    return start, np.minimum(WINDOW, counts[row] - k * STRIDE), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(p: dict, side: str, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, windows, hidden) of one direction; padded steps keep the state."""
    if side == "b":
        x, mask = x[::-1], mask[::-1]
    gates, H = x @ p["W" + side] + p["c" + side], HIDDEN
    h, out = np.zeros((x.shape[1], H), np.float32), np.empty((len(x), x.shape[1], H), np.float32)
    for t in range(len(x)):
        zr = _sigmoid(gates[t, :, : 2 * H] + h @ p["U" + side][:, : 2 * H])
        z, r = zr[:, :H], zr[:, H:]
        u = h @ p["U" + side][:, 2 * H :]
        n = np.tanh(gates[t, :, 2 * H :] + r * u)
        m = mask[t][:, None]
        new = h + m * (1 - z) * (n - h)
        if keep is not None:
            keep.append((h, z, r, u, n, m))
        h = out[t] = new
    return out if side == "f" else out[::-1]


def _read_back(p: dict, g: dict, side: str, x: np.ndarray, steps: list, dout: np.ndarray) -> None:
    """Add the gradients of one direction's weights to ``g``."""
    if side == "b":
        x, dout = x[::-1], dout[::-1]
    U, H, dh = p["U" + side], HIDDEN, 0.0
    for t in range(len(x) - 1, -1, -1):
        h, z, r, u, n, m = steps[t]
        d = dout[t] + dh
        dn = d * m * (1 - z) * (1 - n * n)
        dz = d * m * (h - n) * z * (1 - z)
        dr = dn * u * r * (1 - r)
        da, du = np.concatenate([dz, dr, dn], axis=1), np.concatenate([dz, dr, dn * r], axis=1)
        g["W" + side] += x[t].T @ da
        g["c" + side] += da.sum(axis=0)
        g["U" + side] += h.T @ du
        dh = d * (1 - m * (1 - z)) + du @ U.T


def _forward(p: dict, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit of each window; ``x`` is (time, windows, inputs)."""
    steps = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
    h = np.concatenate([_read(p, s, x, mask, steps[s]) for s in "fb"], axis=2)
    a = np.tanh(h @ p["A"])
    e = np.where(mask, a @ p["v"], -30.0)
    w = np.exp(e - e.max(axis=0))
    w /= w.sum(axis=0)
    pooled = (w[:, :, None] * h).sum(axis=0)
    if keep is not None:
        keep |= {"steps": steps, "h": h, "a": a, "w": w, "pooled": pooled}
    return pooled @ p["o"] + p["d"][0]


def gradients(p: dict, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict:
    """Gradients of the mean log loss for every weight."""
    k: dict = {}
    error = (_sigmoid(_forward(p, x, mask, k)) - labels) / len(labels)
    g = {name: np.zeros_like(v) for name, v in p.items()}
    g["o"], g["d"] = k["pooled"].T @ error, np.array([error.sum()])
    dpool = error[:, None] * p["o"]
    dw = (k["h"] * dpool).sum(axis=2)
    de = k["w"] * (dw - (k["w"] * dw).sum(axis=0)) * mask
    g["v"] = np.einsum("tb,tbk->k", de, k["a"])
    da = de[:, :, None] * p["v"] * (1 - k["a"] ** 2)
    g["A"] = np.einsum("tbh,tbk->hk", k["h"], da)
    dh = k["w"][:, :, None] * dpool + da @ p["A"].T
    for i, side in enumerate("fb"):
        _read_back(p, g, side, x, k["steps"][side], dh[:, :, i * HIDDEN : (i + 1) * HIDDEN])
    return g


def start_weights(seed: int = 7) -> dict:
    r = np.random.default_rng(seed)
    shapes = {"A": (2 * HIDDEN, HIDDEN), "v": (HIDDEN,), "o": (2 * HIDDEN,), "d": (1,)}
    for s in "fb":
        shapes |= {"W" + s: (INPUTS, 3 * HIDDEN), "U" + s: (HIDDEN, 3 * HIDDEN), "c" + s: (3 * HIDDEN,)}
    return {k: (r.normal(0, 0.3, s) if len(s) > 1 or k in "vo" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}


def _evidence(toxic: np.ndarray, clean: np.ndarray, base: float) -> np.ndarray:
    """Log-odds that a text with the n-gram is toxic, against the base rate."""
    share = (toxic + PRIOR * base) / (toxic + clean + PRIOR)
    return (np.log(share / (1 - share)) - np.log(base / (1 - base))).astype(np.float32) / 2


def _laid_out(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(WINDOW)[:, None]
    mask = steps < length
    return inputs[np.minimum(start + steps, len(inputs) - 1)] * mask[:, :, None], mask


def _fit(texts: pa.Array, labels: np.ndarray, rounds: int = ROUNDS, size: int = BATCH) -> bytes:
    pieces = [(w, _grams(w)) for w in word_pieces(texts)]
    base = min(0.9, max(0.01, float(labels.mean())))
    counts = np.zeros((2, INPUTS, 1 << BITS), dtype=np.float32)
    for words, grams in pieces:
        first = words.first
        for i in range(len(words.counts)):
            a, b = first[i], first[i + 1]
            for c, (ids, begins) in enumerate(grams):
                stop = begins[b] if b < len(begins) else len(ids)
                if b > a:
                    counts[labels[words.row + i], c, np.unique(ids[begins[a] : stop])] += 1
    # A training text is read without its own part in the evidence, as an unseen text would be.
    data = []
    for words, grams in pieces:
        inputs = np.zeros((len(words.hashes), INPUTS), np.float32)
        owner = np.repeat(words.row + np.arange(len(words.counts)), words.counts)
        toxic_word = labels[owner] == 1
        for c, (ids, begins) in enumerate(grams):
            own = np.repeat(toxic_word, np.diff(np.r_[begins, len(ids)]))
            value = _evidence(np.maximum(0, counts[1, c][ids] - own), np.maximum(0, counts[0, c][ids] - ~own), base)
            inputs[:, c] = np.maximum.reduceat(value, begins) if len(ids) else 0
        start, length, row = _windows(words.counts)
        data.append((inputs, start, length, row + words.row))
    offsets = np.cumsum([0] + [len(d[0]) for d in data])
    inputs = np.concatenate([d[0] for d in data])
    start = np.concatenate([d[1] + o for d, o in zip(data, offsets)])
    length, row = np.concatenate([d[2] for d in data]), np.concatenate([d[3] for d in data])

    p = start_weights()
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    step, steady = 0, {k: np.zeros(v.shape) for k, v in p.items()}
    worst = inputs.max(axis=1)
    worst = np.array([worst[a : a + n].max() for a, n in zip(start, length)])
    last = 0
    for round_ in range(rounds):
        if round_:
            worst = np.concatenate([_forward(p, *_laid_out(inputs, start[i : i + 8192], length[i : i + 8192])) for i in range(0, len(start), 8192)])
        order = np.lexsort((-worst, row))
        top = order[np.r_[True, row[order][1:] != row[order][:-1]]]
        for _ in range(3):
            shuffled = np.random.default_rng(step).permutation(top)
            for at in range(0, len(shuffled), size):
                some = shuffled[at : at + size]
                g = gradients(p, *_laid_out(inputs, start[some], length[some]), labels[row[some]])
                step += 1
                for k in p:
                    first[k] = 0.9 * first[k] + 0.1 * g[k]
                    second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
                    p[k] = (p[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
                    steady[k] += p[k] if round_ == rounds - 1 else 0.0
                last += round_ == rounds - 1
    p = {k: (v / max(1, last)).astype(np.float32) for k, v in steady.items()}  # the last round's mean is steadier than its end
    out = io.BytesIO()
    np.savez(out, evidence=np.stack([_evidence(counts[1, c], counts[0, c], base) for c in range(INPUTS)]), **p)
    return out.getvalue()


def document_scores(model: dict, texts: pa.Array) -> np.ndarray:
    """Probability for each text that it is toxic, that of its worst window; 0 without words."""
    out = []
    for words in word_pieces(texts):
        best = np.full(len(words.counts), -30.0)
        if len(words.hashes):
            grams = _grams(words)
            inputs = np.stack([np.maximum.reduceat(model["evidence"][c][ids], begins) for c, (ids, begins) in enumerate(grams)], axis=1)
            start, length, row = _windows(words.counts)
            for i in range(0, len(start), 4096):
                logits = _forward(model, *_laid_out(inputs, start[i : i + 4096], length[i : i + 4096]))
                np.maximum.at(best, row[i : i + 4096], logits)
        out.append(np.where(words.counts > 0, _sigmoid(best), 0.0))
    return np.concatenate(out) if out else np.zeros(0)


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", folds: int = 4, held_out: int = 2, threshold: float = 0.3,
    sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id_col, held_out, score, predicted)`` per row: the probability that its text is toxic.

    Learns from at most ``sample_rows`` labelled rows outside the held-out fold. A null,
    empty or blank text scores 0. Rows with equal texts get equal scores.
    Without any labelled row all scores are 0.5.
    """
    packed = fitted(labelled_sample(docs, labels, label_col, folds, held_out, sample_rows, id_col, text_col), _fit)
    if packed is None:
        return scored(docs, lambda texts: np.full(len(texts), 0.5), folds, held_out, threshold, id_col, text_col)
    model = dict(np.load(io.BytesIO(packed)))
    return scored(docs, lambda texts: document_scores(model, texts), folds, held_out, threshold, id_col, text_col)
