"""Cross-entropy difference between a target and a background language model.

Both models are interpolated word-bigram models over one vocabulary: all words of the
corpus. The background is the whole corpus, the target its chosen part. A text whose
words cost the target model less than the background model belongs to the target's
domain (Moore and Lewis, "Intelligent Selection of Language Model Training Data",
ACL 2010).

Words and word pairs are known by 47-bit hashes and counted exactly. Their number grows
with the corpus, so no task ever holds them all: documents are dealt into blocks, each
block sends its distinct words and pairs to the slices of the hash space, and every
slice answers with the corpus counts. A text's own counts are taken off before it is
scored, so that no text meets its own words in either model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.memory import give_back
from fraudscope.llm.words import mixed, text_bytes, word_pieces
from fraudscope.session import stored

#: Text in a block of documents, which one task counts at a time; there are as many slices of the hash space.
BLOCK_BYTES = 4 << 20
#: Weight of the bigram estimate against the word's own, and pseudo-count of each word.
BIGRAM, SMOOTHING = 0.6, 0.5
#: Words and pairs are even and odd numbers of six bytes.
_WORD_BYTES = 6
_SPACE = 1 << (8 * _WORD_BYTES)
#: Words that are scored together, and distinct words that a task gathers before it passes them on.
_SCORED, _GATHERED = 1 << 17, 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, low bytes first, so that compression removes the zeros of small numbers."""
    both = np.stack([np.asarray(c, dtype="<i8") for c in columns])
    return both.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _unpacked(raw, columns: int) -> np.ndarray:
    """Columns as :func:`_packed` took them."""
    planes = np.frombuffer(raw, dtype=np.uint8)
    planes = planes.reshape(columns, 8, len(planes) // (8 * columns))
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _numbered(hashes: np.ndarray, odd: int) -> np.ndarray:
    return (hashes >> np.uint64(17) << np.uint64(1)) | np.uint64(odd)


def _encoded(docs: DataFrame) -> DataFrame:
    """``(id, words, block)`` with each text as the numbers of its words, six bytes each."""

    def run(batches):
        for batch in batches:
            for words in word_pieces(batch.column(1)):
                numbers = _numbered(words.hashes, 0).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
                ends, rows = (_WORD_BYTES * words.first).astype(np.int32), len(words.counts)
                coded = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(numbers))])
                some = batch.slice(words.row, rows)
                yield pa.RecordBatch.from_arrays([some.column(0), coded, some.column(2)], ["id", "words", "block"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, words binary, block int")


def _corpus_size(docs: DataFrame, chosen: DataFrame) -> tuple[int, list[int]]:
    """Distinct words of all texts, and the words of the target's and of all texts with repeats."""

    def run(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for words in word_pieces(batch.column(1)):
                n = len(words.counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, n), pa.array(words.counts.astype(np.int64)), pa.nulls(n, pa.int64())], ["id", "n", "word"])
                seen = np.union1d(seen, _numbered(words.hashes, 0))
                if len(seen) > _GATHERED:
                    yield distinct(seen, batch)
                    seen = seen[:0]
        if len(seen):
            yield distinct(seen, batch)

    def distinct(seen, batch):
        none = pa.nulls(len(seen), batch.column(0).type), pa.nulls(len(seen), pa.int64())
        return pa.RecordBatch.from_arrays([*none, pa.array(seen.view(np.int64))], ["id", "n", "word"])

    kind = docs.schema["id"].dataType.simpleString()
    sizes = stored(docs.select("id", "text").mapInArrow(run, f"id {kind}, n long, word long"), "corpus-size")
    vocabulary = sizes.where("word is not null").select("word").distinct().count()
    texts = sizes.where("n is not null")
    return vocabulary, [rows.agg(F.sum("n")).first()[0] or 0 for rows in (texts.join(chosen, "id", "left_semi"), texts)]


def _coded(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each encoded text, number of every word, and number of the pair that it ends (0 at a text's start)."""
    raw, ends = text_bytes(column)
    wide = np.zeros(((ends[-1] - ends[0]) // _WORD_BYTES, 8), np.uint8)
    wide[:, :_WORD_BYTES] = raw[ends[0] : ends[-1]].reshape(-1, _WORD_BYTES)
    word, counts = wide.view("<u8")[:, 0], np.diff(ends) // _WORD_BYTES
    pair = np.zeros(len(word), np.uint64)
    pair[1:] = _numbered(mixed(word[:-1] * _SPREAD + word[1:]), 1)
    pair[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return counts, word, pair


def _texts_and_targets(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's texts, and for each whether its id is among the block's target ids (the rows without words)."""
    wanted = pc.is_null(rows["words"])
    texts = rows.filter(pc.invert(wanted))
    return texts, pc.is_in(texts["id"], value_set=rows.filter(wanted)["id"].combine_chunks()).to_numpy().astype(bool)


def _block_counts(texts: pa.Table, target: np.ndarray, slices: int) -> Iterator[tuple[int, bytes]]:
    """``(slice, packed places and counts)`` of one block's distinct words and word pairs."""
    counts, word, pair = _coded(texts["words"])
    chosen = np.repeat(target, counts)
    numbers, n = np.unique(np.concatenate([word, pair[pair > 0]]), return_counts=True)
    of_target = np.zeros(len(n), np.int64)
    some, m = np.unique(np.concatenate([word[chosen], pair[chosen & (pair > 0)]]), return_counts=True)
    of_target[np.searchsorted(numbers, some)] = m
    cuts = np.searchsorted(numbers, np.array([k * _SPACE // slices for k in range(slices + 1)], np.uint64))
    for k in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[k], cuts[k + 1])
        yield int(k), _packed(np.diff(numbers[part].view(np.int64), prepend=0), of_target[part], n[part])


def _answers(messages: pa.Table) -> pa.Table:
    """For each block's words and pairs in one slice their target and background counts in the whole corpus."""
    read = [_unpacked(raw.as_buffer(), 3) for raw in messages["counts"]]
    ends = np.cumsum([m.shape[1] for m in read])
    _, place = np.unique(np.concatenate([np.cumsum(m[0]) for m in read]), return_inverse=True)
    found = [np.bincount(place, weights=np.concatenate([m[t] for m in read])) for t in (1, 2)]
    del read
    packed = [_packed(*(f[part] for f in found)) for part in np.split(place, ends[:-1])]
    del place, found
    give_back()
    return pa.table({"block": messages["block"], "slice": messages["slice"], "counts": pa.array(packed, pa.binary())})


def _own_counts(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each place how often its value stands in its row."""
    order = np.lexsort((value, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (value[order][1:] != value[order][:-1])
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.diff(np.r_[np.flatnonzero(new), len(order)])[np.cumsum(new) - 1]
    return out


def token_losses(
    words: np.ndarray, total: np.ndarray, vocabulary: int, context: np.ndarray, pairs: np.ndarray,
) -> np.ndarray:
    """Negative log-probability of each word, given the model's counts of it, of all words, of the word before and of both."""
    single = (words + SMOOTHING) / (total + SMOOTHING * vocabulary)
    double = np.minimum(1.0, pairs / np.maximum(1, context))
    weight = np.where(context > 0, BIGRAM, 0.0)
    return -np.log(weight * double + (1 - weight) * single)


def _mean_losses(
    counts: np.ndarray, word: np.ndarray, pair: np.ndarray, target: np.ndarray, numbers: np.ndarray, known: np.ndarray, vocabulary: int, totals: list[int],
) -> np.ndarray:
    """Mean loss of some whole texts under the target and the background model; 0 for a text without words.

    ``known`` holds the corpus counts of the sorted ``numbers``.
    """
    row, inside = np.repeat(np.arange(len(counts)), counts), pair > 0
    at, at_pair = np.searchsorted(numbers, word), np.searchsorted(numbers, pair[inside])
    own_words, own_pairs = _own_counts(row, word), _own_counts(row[inside], pair[inside])
    out = np.zeros((2, len(counts)))
    for t in range(2):
        own = np.ones(len(word), np.int64) if t else target[row].astype(np.int64)  # the background holds every text
        singles = known[t][at] - own_words * own
        context, pairs = np.zeros(len(word)), np.zeros(len(word))
        context[inside] = singles[np.flatnonzero(inside) - 1]
        pairs[inside] = known[t][at_pair] - own_pairs * own[inside]
        loss = token_losses(singles, totals[t] - counts[row] * own, vocabulary, context, pairs)
        out[t] = np.bincount(row, weights=loss, minlength=len(counts)) / np.maximum(1, counts)
    return out


def domain_scores(
    docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id_col, n_tokens, target_loss, background_loss, score)`` per row of ``docs``.

    ``targets`` lists in ``id_col`` the documents of the target domain. Losses are means
    per token in nats and ``score`` is target minus background: the lower, the closer to
    the target. A text without words has 0 tokens and null losses. A row without an id
    is never a target.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = docs.schema[id_col].dataType

    def block(no_id):
        return F.pmod(F.xxhash64(no_id, "id"), F.lit(blocks)).cast("int").alias("block")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = targets.select(F.col(id_col).cast(kind).alias("id")).where("id is not null").distinct()
    vocabulary, totals = _corpus_size(texts, chosen)
    wanted = chosen.select("id", F.lit(None).cast("binary").alias("words"), block(F.lit(None).cast("string")))
    dealt = _encoded(texts.select("id", "text", block(F.when(F.col("id").isNull(), F.col("text"))))).unionByName(wanted).groupBy("block")

    def count(key, rows):
        found = list(_block_counts(*_texts_and_targets(rows), blocks))
        give_back()
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(found), pa.int32()),
            "slice": pa.array([k for k, _ in found], pa.int32()), "counts": pa.array([c for _, c in found], pa.binary())})

    message = "block int, slice int, counts binary"
    answers = dealt.applyInArrow(count, message).groupBy("slice").applyInArrow(_answers, message).groupBy("block")

    def score(key, rows, found):
        rows, target = _texts_and_targets(rows)
        counts, word, pair = _coded(rows["words"])
        numbers = np.unique(np.concatenate([word, pair[pair > 0]]))
        known = [_unpacked(raw.as_buffer(), 2) for raw in found.sort_by("slice")["counts"]]
        known = np.concatenate([np.zeros((2, 0), np.int64), *known], axis=1)
        first, losses, start = np.r_[0, np.cumsum(counts)], [np.zeros((2, 0))], 0
        while start < len(counts):
            stop = max(start + 1, int(np.searchsorted(first, first[start] + _SCORED, "right")) - 1)
            part = slice(first[start], first[stop])
            losses.append(_mean_losses(counts[start:stop], word[part], pair[part], target[start:stop], numbers, known, vocabulary, totals))
            start = stop
        of_target, of_all = np.concatenate(losses, axis=1)
        del word, pair, numbers, known
        give_back()
        columns = [rows["id"], pa.array(counts.astype(np.int64)), *(pa.array(x, mask=counts == 0) for x in (of_target, of_all, of_target - of_all))]
        return pa.table(columns, names=[id_col, "n_tokens", "target_loss", "background_loss", "score"])

    return dealt.cogroup(answers).applyInArrow(
        score, f"`{id_col}` {kind.simpleString()}, n_tokens long, target_loss double, background_loss double, score double")
