"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is normalised as the model asks and cut before every run of word-start
marks. No piece of such a vocabulary spans a cut, which is checked when the model
is read, so stretches are encoded on their own and frequent ones only once.
Within a stretch an agenda holds the adjacent symbol pairs that form a piece,
best score first and leftmost among equals; the top pair is merged until none is
left. Characters outside the vocabulary become byte pieces.

Every batch's newly met stretches are also encoded by the ``sentencepiece``
library; a difference is an error, never a silent result.
"""

from __future__ import annotations

import gc
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = "▁"
#: Latin letters and ASCII punctuation: a text is also cut between the two if no piece holds both side by side.
_LETTER, _SIGN = "[A-Za-zÀ-ÖØ-öø-ɏ]", r"[!-/:-@\[-`{-~]"
#: Stretches that a task remembers; it forgets all and starts again beyond that.
REMEMBERED = 600_000
#: Characters above which a stretch's agenda is a heap.
LONG_STRETCH = 100
_NO_PAIR = np.iinfo(np.int32).max


class PieceCoder:
    """Encodes and decodes whole texts with the model file at ``path``."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.library.get_piece_size()
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.rank = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.table = {i: piece.replace(_MARK, " ") for piece, i in self.ids.items()}
        self.bytes = {int(self.library.id_to_piece(i)[3:-1], 16): i for i in range(n) if self.library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.end = self.library.eos_id()
        if len(self.bytes) != 256 or any(re.search(f"[^{_MARK}]{_MARK}", p) for p in self.ids):
            raise ValueError("the model must have byte pieces and no piece with a word start inside")
        spanned = any(re.search(f"{_LETTER}{_SIGN}|{_SIGN}{_LETTER}", p) for p in self.ids)
        runs = "" if spanned else f"{_MARK}*{_LETTER}+(?={_SIGN}|{_MARK}|$)|{_MARK}*{_SIGN}+(?={_LETTER}|{_MARK}|$)|"
        self.stretch = re.compile(f"{runs}{_MARK}*[^{_MARK}]+|{_MARK}+")
        self.names = [str(i) for i in range(n)]
        self.char_ids = np.arange(0x110000, dtype=np.int32) + n
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        by_score = sorted(self.ids, key=lambda p: (self.rank[p], self.ids[p]))
        self.ranked_id = np.array([self.ids[p] for p in by_score], dtype=np.int32)
        pairs = {(self.ids[p[:k]] << 32) | self.ids[p[k:]]: r for r, p in enumerate(by_score) for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int32)
        self.known: dict[str, tuple[int, str, str]] = {}

    def merged(self, stretches: list[str]) -> list[list[int]]:
        """The ids of each stretch, by merging its pairs in order of their score.

        Short stretches go through their agendas side by side: a row of ``costs`` is
        one stretch's agenda, and each round merges every row's best pair.
        """
        out: list[list[int]] = [[]] * len(stretches)
        lengths = np.array([len(s) for s in stretches])
        for low, high in ((0, 8), (8, 16), (16, 32), (32, LONG_STRETCH)):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            for at in range(0, len(rows), 8192):
                some = rows[at : at + 8192]
                points = np.frombuffer("".join(stretches[i].ljust(high, "\0") for i in some).encode("utf-32-le"), dtype=np.uint32)
                symbols = self.char_ids[points].reshape(-1, high)
                left = lengths[some]
                symbols[np.arange(high) >= left[:, None]] = -1
                ids = self._merge_rows(symbols)
                for i, n, row in zip(some.tolist(), (ids >= 0).sum(axis=1).tolist(), ids.tolist()):
                    out[i] = row[:n]
        for i in np.flatnonzero(lengths > LONG_STRETCH).tolist():
            out[i] = [self.ids[s] if s in self.ids else self.library.get_piece_size() + ord(s) for s in self._merged_long(list(stretches[i]))]
        unknown = self.library.get_piece_size()
        for i, ids in enumerate(out):
            if ids and max(ids) >= unknown:
                out[i] = [j for s in ids for j in ([s] if s < unknown else [self.bytes[b] for b in chr(s - unknown).encode()])]
        return out

    def _costs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the sorted pair table, by score; ``len(self.pairs)`` if it forms no piece."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.pair_rank[at], _NO_PAIR)

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        n, width = symbols.shape
        costs = np.full((n, width), _NO_PAIR, dtype=np.int32)
        costs[:, :-1] = self._costs(symbols[:, :-1], symbols[:, 1:])
        done, live, cols = symbols.copy(), np.arange(n), np.arange(width)
        while True:
            best = costs.argmin(axis=1)
            rank = costs[np.arange(len(live)), best]
            more = rank < _NO_PAIR
            done[live[~more]] = symbols[~more]
            live, symbols, costs, best, rank = live[more], symbols[more], costs[more], best[more], rank[more]
            if not len(live):
                return done
            row = np.arange(len(live))
            shift = cols + (cols > best[:, None])
            beyond = shift >= width
            shift[beyond] = width - 1
            symbols, costs = np.take_along_axis(symbols, shift, 1), np.take_along_axis(costs, shift, 1)
            symbols[beyond], costs[beyond] = -1, _NO_PAIR
            symbols[row, best] = self.ranked_id[rank]
            after = np.minimum(best + 1, width - 1)
            costs[row, best] = np.where(best + 1 < width, self._costs(symbols[row, best], symbols[row, after]), _NO_PAIR)
            has = np.flatnonzero(best > 0)
            costs[has, best[has] - 1] = self._costs(symbols[has, best[has] - 1], symbols[has, best[has]])

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """The same merges with the agenda as a heap, for stretches such as text without spaces."""
        rank, end = self.rank, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(rank[p], i, p) for i, p in enumerate(map("".join, zip(symbols, symbols[1:]))) if p in rank]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= end or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue  # one of the two was merged elsewhere meanwhile
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < end and (new := symbols[left] + symbols[right]) in rank:
                    heapq.heappush(agenda, (rank[new], left, new))
        return [s for s in symbols if s]

    def decoded(self, ids: list[int]) -> str:
        """The text of a stretch's ids; runs of byte pieces are read as UTF-8."""
        table = self.table
        try:
            return "".join([table[i] for i in ids])
        except KeyError:
            return b"".join(table[i].encode() if i in table else bytes([self.byte_of[i]]) for i in ids).decode("utf-8", "replace")

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches and check them against the library."""
        # The library puts a word-start mark before a text, so one is left off here; it has no ids for an empty text.
        # A stretch without a mark stands after a line feed, which merges with nothing.
        theirs = self.library.encode([s[1:] if s[0] == _MARK else "\n" + s for s in stretches], num_threads=1)
        names = self.names
        for s, expected, ids in zip(stretches, theirs, self.merged(stretches)):
            if s[0] != _MARK:
                expected = expected[2:]
            if ids != expected and s != _MARK:
                raise ValueError(f"encoding of {s!r} differs from the library's: {ids} and {expected}")
            self.known[s] = (len(ids), " ".join([names[i] for i in ids]), self.decoded(ids))

    def coded(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text: number of ids with the end id, the ids joined by spaces, and the text that they decode to."""
        found = [self.stretch.findall(_MARK + text.replace(" ", _MARK)) if text else [] for text in texts]
        every = set().union(*found)
        new = every.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, every
        if new:
            self.learn(list(new))
        out = []
        for stretches in found:
            counts, ids, parts = zip(*map(self.known.__getitem__, stretches)) if stretches else ((), (), ())
            out.append((sum(counts) + 1, " ".join([*ids, str(self.end)]), "".join(parts)[1:]))
        return out


_coders: dict[str, PieceCoder] = {}


def _coder(path: str) -> PieceCoder:
    if path not in _coders:
        _coders[path] = PieceCoder(path)
    return _coders[path]


def piece_codes(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``(id_col, n_tokens, ids, decoded)``: the text's ids with an end id, joined by spaces, and their text.

    ``model`` is the path of the vocabulary on every executor; by default the
    file ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR. A null or empty
    text has the end id only. Repeated rows are coded alike and all kept.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches):
        coder = _coder(path)
        gc.disable()  # nothing here forms cycles, and scanning the remembered stretches over and over takes long
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids, texts = zip(*coder.coded([x or "" for x in part.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                    [id_col, "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids string, decoded string")


def piece_digests(codes: DataFrame) -> DataFrame:
    """The codes with SHA-256 digests in place of the ids and the decoded text."""
    return codes.withColumn("ids_sha256", F.sha2("ids", 256)).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("ids", "decoded")
