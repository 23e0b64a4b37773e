"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A text's words are its runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased. All words of a piece
of a batch are hashed at once from one running polynomial sum over the UTF-8
bytes, so no Python object is made for a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_HASH = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown when a longer text comes, then kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(n, PIECE_BYTES + 1).bit_length()
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of some neighbouring rows of a batch.

    ``row`` is the first row; ``counts`` holds the words of each row; ``hashes``,
    ``starts`` and ``ends`` have an entry for each word, the latter two into ``data``.
    """

    row: int
    data: np.ndarray
    text_ends: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each row's first word, and the number of all words at the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n+1 offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def _hash_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gap = _IS_SPACE[data]
    before = np.empty(len(data) + 1, dtype=bool)  # a word can start after a gap or where a text starts
    before[0], before[1:] = True, gap
    before[cuts] = True
    starts = np.flatnonzero(~gap & before[:-1])
    after = np.empty(len(data) + 1, dtype=bool)
    after[:-1], after[-1] = gap, True
    after[cuts[cuts > 0]] = True
    ends = np.flatnonzero(~gap & after[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_HASH[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return mixed(hashes + (ends - starts).astype(np.uint64)), starts, ends


def word_pieces(column: pa.Array) -> Iterator[Words]:
    """The words of every row of a string column, in pieces of about ``PIECE_BYTES`` of text."""
    raw, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        data, cuts = raw[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        hashes, starts, ends = _hash_words(data, cuts)
        counts = np.diff(np.searchsorted(starts, cuts))
        yield Words(row, data, cuts[1:], counts, hashes, starts, ends)
        row = stop


def shingle_hashes(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each row its shingles of ``size`` words in order of the text, repeats included.

    A shorter text's whole sequence is its one shingle; a text without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    rolled = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + h[k : k + len(rolled)]
    rolled = mixed(rolled)
    first = words.first
    for i, count in enumerate(words.counts):
        if count >= size:
            yield rolled[first[i] : first[i + 1] - size + 1]
        elif count:
            short = 0
            for x in h[first[i] : first[i + 1]].tolist():
                short = (short * _BASE + x) % (1 << 64)
            yield mixed(np.array([(short * _BASE + int(count)) % (1 << 64)], dtype=np.uint64))
        else:
            yield h[:0]
