"""Exact Jaccard self-join of documents on their word n-grams, with set-relation skipping.

The join finds every pair of documents whose n-gram sets reach the similarity
threshold. It returns each document's number of such links and the group that they
connect, not the pairs, whose number grows with the square of a group. It follows the idea of exact set joins that use
relations between sets (Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join", VLDB 2017):

* Equal sets are one set from the start.
* All n-grams have one global order, rare ones first. Two similar sets share an
  n-gram within a prefix of that order, so only prefixes are indexed. Lists of
  the index are cut into blocks of sets of like size; a block is skipped whole
  when positions leave no block of the list enough n-grams to reach the threshold.
* Sets that remain in a list are gathered around the list's smallest set and
  compared there. The overlaps of one set with all others are counted through an
  inverted list per n-gram; those of a highly similar set are derived from them
  by visiting only the lists of the n-grams in which the two sets differ. A pair
  that meets in several gatherings is counted in the first of them.

Texts are never shuffled: each pass over them emits hashes only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.memory import give_back
from fraudscope.llm.words import mixed, shingle_hashes, word_pieces
from fraudscope.operators.components import component_labels
from fraudscope.session import stored

#: Counters of the approximate n-gram frequencies that order the n-grams; any order gives right results.
FREQUENCY_BITS = 22
_SLICE = 1 << 16
#: Postings that one task of the index works on.
POSTINGS_PER_PART = 1 << 19
#: Sets of like size in one block of an index list.
BLOCK = 64
#: N-grams of the sets that are compared in one task; larger gatherings are compared piece by piece.
GATHERED_NGRAMS = 1 << 22
#: Bits of the filter that tells which sets have to be built again for comparison.
FILTER_BITS = 24

_POSTING = np.dtype([("token", "<u8"), ("set", "<i8"), ("size", "<i4"), ("pos", "<i4")])


def _distinct_sets(column: pa.Array, ngram: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(row, sorted distinct n-gram hashes, 64-bit id of the set) for each text."""
    row = 0
    for words in word_pieces(column):
        for grams in shingle_hashes(words, ngram):
            grams = np.unique(grams)
            key = (int(grams.sum(dtype=np.uint64)) + len(grams)) % (1 << 64)
            yield row, grams, key - (1 << 64) if key >> 63 else key
            row += 1


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses well in shuffles."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(raw: pa.Scalar, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw.as_buffer(), np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _survey(docs: DataFrame, id_col: str, text_col: str, ngram: int) -> DataFrame:
    """One row per document with its set's size and id, and each task's n-gram counts in slices."""

    def run(batches):
        counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)
        for batch in batches:
            sizes, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            held, waiting = [], 0
            for row, grams, key in _distinct_sets(batch.column(1), ngram):
                sizes[row], keys[row] = len(grams), key
                held.append(_bucket(grams))
                waiting += len(grams)
                if waiting > len(counts) or row == batch.num_rows - 1:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts)).astype(np.uint32)
                    held, waiting = [], 0
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes), pa.array(keys), none.cast(pa.int32()), none.cast(pa.binary())],
                ["doc", "size", "set", "slice", "counts"])
        slices = counts.reshape(-1, _SLICE)
        none = pa.nulls(len(slices)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(np.arange(len(slices), dtype=np.int32)), pa.array([zlib.compress(np.minimum(s, 255).astype(np.uint8).tobytes(), 1) for s in slices], pa.binary())],
            ["doc", "size", "set", "slice", "counts"])
        del counts, slices
        give_back()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc long, size long, set long, slice int, counts binary")


def _frequency_ranks(slices: DataFrame) -> np.ndarray:
    """A rank from 0 (rare) to 255 for each counter, on a logarithmic scale."""

    def ranked(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0) + np.frombuffer(zlib.decompress(raw.as_buffer()), dtype=np.uint8).astype(np.int64)
        ranks = [np.minimum(8 * np.log2(np.maximum(s, 1)), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], ["slice", "ranks"])

    out = np.zeros(((1 << FREQUENCY_BITS) // _SLICE, _SLICE), dtype=np.uint8)
    for r in slices.repartition("slice").mapInArrow(ranked, "slice int, ranks binary").toLocalIterator():  # 4 MB at any input size
        out[r.slice] = np.frombuffer(r.ranks, dtype=np.uint8)
    return out.reshape(-1)


def _named(grams: np.ndarray) -> np.ndarray:
    """The set's n-grams as sorted 48-bit hashes, whose upper bytes compress well."""
    return np.sort(mixed(grams) >> np.uint64(16))


def _ordered(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The set's 48-bit hashes in the global order, rare n-grams first."""
    by_rank = (ranks[_bucket(grams)].astype(np.uint64) << np.uint64(48)) | (mixed(grams) >> np.uint64(16))
    return np.sort(by_rank) & np.uint64((1 << 48) - 1)


def _postings(docs: DataFrame, text_col: str, ngram: int, percent: int, ranks: np.ndarray, parts: int) -> DataFrame:
    """Packed postings of the sets' prefixes, dealt into ``parts`` by n-gram."""

    def packed(found: list[np.ndarray]):
        rows = np.concatenate(found)
        part = (mixed(rows["token"]) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        rows, part = rows[order], part[order]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        blobs = [_packed(rows[a:b]) for a, b in zip(cuts, np.r_[cuts[1:], len(rows)])]
        return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(blobs, pa.binary())], ["part", "postings"])

    def run(batches):
        seen, found, held = set(), [], 0
        for batch in batches:
            for _, grams, key in _distinct_sets(batch.column(0), ngram):
                if key in seen or not len(grams):
                    continue
                seen.add(key)
                n = len(grams)
                prefix = n - -(-percent * n // 100) + 1
                rows = np.empty(prefix, dtype=_POSTING)
                rows["token"], rows["set"], rows["size"], rows["pos"] = _ordered(grams, ranks)[:prefix], key, n, np.arange(prefix)
                found.append(rows)
                held += prefix
                if held > POSTINGS_PER_PART:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)
        del seen, found
        give_back()

    return docs.select(text_col).mapInArrow(run, "part int, postings binary")


def live_postings(rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Postings that can belong to a similar pair, and for each the first index of its list.

    Lists hold one n-gram's sets by size and end where the next set is too large
    for the one before. Blocks without a partner block in their list are skipped.
    """
    same = np.sort(rows["token"])
    shared = np.unique(same[1:][same[1:] == same[:-1]])
    at = np.searchsorted(shared, rows["token"])
    rows = rows[(at < len(shared)) & (shared[np.minimum(at, len(shared) - 1)] == rows["token"])] if len(shared) else rows[:0]
    rows = rows[np.lexsort((rows["set"], rows["size"], rows["token"]))]
    if len(rows):
        again = np.r_[False, (rows["token"][1:] == rows["token"][:-1]) & (rows["set"][1:] == rows["set"][:-1])]
        rows = rows[~again]
    if not len(rows):
        return rows, np.zeros(0, np.int64)
    size = rows["size"].astype(np.int64)
    new = np.r_[True, (rows["token"][1:] != rows["token"][:-1]) | (100 * size[:-1] < percent * size[1:])]
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(rows)]
    keep = np.zeros(len(rows), dtype=bool)
    left = size - rows["pos"]
    # The smaller set of a similar pair shares an n-gram within an even shorter prefix.
    early = rows["pos"] <= size - -(-2 * percent * size // (100 + percent))

    def similar(i, j):
        """Whether the sets at i and j, the latter no smaller, can be similar."""
        need = -(-percent * (size[i] + size[j]) // (100 + percent))
        return early[i] & (100 * size[i] >= percent * size[j]) & (np.minimum(left[i], left[j]) >= need)

    two = starts[ends - starts == 2]
    keep[two] = keep[two + 1] = similar(two, two + 1)
    for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
        cuts = np.arange(a, b, BLOCK)
        most = np.maximum.reduceat(left[a:b], cuts - a)
        small, large = size[cuts], size[np.r_[cuts[1:], b] - 1]
        is_open = np.ones(len(cuts), dtype=bool)  # blocks with sets that have no partner yet
        for k, cut in enumerate(cuts):
            need = -(-percent * (small[k] + small[k:]) // (100 + percent))
            near = (100 * large[k] >= percent * small[k:]) & (np.minimum(most[k], most[k:]) >= need)
            i = np.arange(cut, min(cut + BLOCK, b))[:, None]
            for other in (k + np.flatnonzero(near & (is_open[k] | is_open[k:]))).tolist():
                if not (is_open[k] or is_open[other]):
                    continue  # so a list of near copies takes one comparison a block
                j = np.arange(cuts[other], min(cuts[other] + BLOCK, b))
                pairs = similar(i, j) & (i < j)
                keep[i[:, 0]] |= pairs.any(axis=1)
                keep[j] |= pairs.any(axis=0)
                is_open[k], is_open[other] = not keep[i].all(), not keep[j].all()
    lists = np.repeat(starts, ends - starts)
    return rows[keep], lists[keep]


def _gatherings(percent: int):
    def run(table: pa.Table) -> pa.Table:
        raw = [_unpacked(x, _POSTING) for x in table["postings"]]
        rows, lists = live_postings(np.concatenate(raw), percent)
        if len(rows):
            cuts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
            center = np.repeat(rows["set"][cuts], np.diff(np.r_[cuts, len(rows)]))
            pairs = np.unique(np.stack([center, rows["set"], rows["size"].astype(np.int64)], axis=1), axis=0)
        else:
            pairs = np.zeros((0, 3), np.int64)
        return pa.table({"center": pairs[:, 0], "set": pairs[:, 1], "size": pairs[:, 2]})

    return run


def _set_filter(sets: DataFrame) -> np.ndarray:
    """A byte for eight low values of a set's id, with the bits of wanted sets set. A full filter lets through all, which costs time only."""
    width = 1 << FILTER_BITS - 6
    low = F.col("set").bitwiseAND((1 << FILTER_BITS) - 1)

    def marked(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column(0).to_numpy()
            for k in np.unique(at // width).tolist():
                found.setdefault(k, np.zeros(width, dtype=bool))[at[at // width == k] % width] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array([np.packbits(f).tobytes() for f in found.values()], pa.binary())], ["slice", "bits"])

    out = np.zeros((64, width // 8), dtype=np.uint8)
    lows = sets.select(low.alias("low")).distinct()
    slices = lows.repartition(64, F.floor(F.col("low") / width)).mapInArrow(marked, "slice int, bits binary")
    for r in slices.toLocalIterator():  # 2 MB at any input size
        out[r.slice] = np.frombuffer(r.bits, dtype=np.uint8)
    return out.reshape(-1)


def _wanted_sets(docs: DataFrame, text_col: str, ngram: int, wanted: np.ndarray) -> DataFrame:
    def run(batches):
        seen = set()
        for batch in batches:
            keys, grams_of = [], []
            for _, grams, key in _distinct_sets(batch.column(0), ngram):
                low = key & ((1 << FILTER_BITS) - 1)
                if len(grams) and key not in seen and int(wanted[low >> 3]) >> (7 - (low & 7)) & 1:
                    seen.add(key)
                    keys.append(key)
                    grams_of.append(_packed(_named(grams)))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(grams_of, pa.binary())], ["set", "grams"])
        del seen
        give_back()

    return docs.select(text_col).mapInArrow(run, "set long, grams binary").dropDuplicates(["set"])


class _Index:
    """Inverted lists of some sets: for each n-gram the positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        self.owner, grams = owner[order], grams[order]
        cuts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        self.grams, self.starts, self.lengths = grams[cuts], cuts, np.diff(np.r_[cuts, len(grams)])
        self.n = len(sets)

    def overlaps(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each set holds."""
        at = np.searchsorted(self.grams, grams)
        at = at[(at < len(self.grams)) & (self.grams[np.minimum(at, len(self.grams) - 1)] == grams)]
        lengths = self.lengths[at]
        if not len(at):
            return np.zeros(self.n, np.int64)
        begin = np.cumsum(lengths) - lengths
        spots = np.arange(lengths.sum()) - np.repeat(begin - self.starts[at], lengths)
        return np.bincount(self.owner[spots], minlength=self.n)


def similar_sets(
    sets: list[np.ndarray], percent: int, copies: np.ndarray, side: np.ndarray | None = None, met: list[np.ndarray] | None = None,
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all sets which similar pairs connect, and the copies of all sets similar to each.

    Pairs on the same ``side`` and those that have an entry of ``met`` in common are
    counted elsewhere. Walks from set to similar set: the overlaps of the next set are
    derived from those of the set before when the two share most n-grams.
    """
    links, counts = [], np.zeros(len(sets), np.int64)
    sizes, is_open = np.array([len(s) for s in sets]), np.ones(len(sets), dtype=bool)
    index = _Index(sets)
    before = _Index(met) if met is not None and any(map(len, met)) else None
    for start in range(len(sets)):
        if not is_open[start]:
            continue
        is_open[start] = False
        todo, last, overlaps = [start], None, None
        while todo:
            x = todo.pop()
            if last is not None:
                gone = np.setdiff1d(sets[last], sets[x], assume_unique=True)
                new = np.setdiff1d(sets[x], sets[last], assume_unique=True)
            if last is not None and len(gone) + len(new) < len(sets[x]):
                overlaps = overlaps - index.overlaps(gone) + index.overlaps(new)
            else:
                overlaps = index.overlaps(sets[x])
            last = x
            similar = 100 * overlaps >= percent * (sizes[x] + sizes - overlaps)
            for i in np.flatnonzero(similar & is_open).tolist():
                links.append((x, i))
                todo.append(i)
            is_open[similar] = False
            similar[x] = False
            if side is not None:
                similar &= side != side[x]
            if before is not None and len(met[x]):
                similar &= before.overlaps(met[x]) == 0
            counts[x] = copies[similar].sum()
    return links, counts


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        grams = [_unpacked(x, np.uint64) for x in table["grams"]]
        order = np.lexsort((table["set"].to_numpy(), [len(g) for g in grams]))
        ids, copies, side = (table[c].to_numpy()[order] for c in ("set", "copies", "own"))
        met = table["met"].to_numpy()
        whole = table["low"][0].as_py() == table["high"][0].as_py()
        links, counts = similar_sets([grams[i] for i in order], percent, copies, None if whole else side, [met[i] for i in order])
        ends, some = ids[np.array(links, dtype=np.int64).reshape(-1, 2)], counts > 0
        return pa.table({
            "a": np.r_[ends[:, 0], ids[some]], "b": np.r_[ends[:, 1], ids[some]], "n": np.r_[np.zeros(len(ends), np.int64), counts[some]]})

    return run


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 75
) -> DataFrame:
    """Per document ``(id_col, n_shingles, component_id, n_links)``.

    Two documents are linked when their sets of distinct word ``ngram``s have a
    Jaccard similarity of ``percent`` / 100 or more. ``n_links`` is the number of
    other documents that a document is linked to and ``component_id`` the
    smallest id that a document reaches over links, its own included. A text with
    fewer words is one n-gram; a null, empty or blank text has none, and no links.
    Documents without an id are left out. Repeated ids keep all their rows.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    spark = docs.sparkSession
    surveyed = stored(_survey(docs, id_col, text_col, ngram), "ngram-sets")
    sets = surveyed.where("slice is null").select("doc", "size", "set")
    ranks = _frequency_ranks(surveyed.where("slice is not null").select("slice", "counts"))
    total = sets.agg(F.sum("size")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * (100 - percent) // 100 // POSTINGS_PER_PART + 1)

    gathered = stored(
        _postings(docs, text_col, ngram, percent, ranks, parts)
        .groupBy("part").applyInArrow(_gatherings(percent), "center long, set long, size long").distinct(),
        "ngram-gatherings")
    grams = _wanted_sets(docs, text_col, ngram, _set_filter(gathered))

    pieces = gathered.groupBy("center").agg(F.ceil(F.sum("size") / GATHERED_NGRAMS).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("set"), F.col("pieces")).cast("int")
    first = stored(sets.where("size > 0").groupBy("set").agg(F.min("doc").alias("first"), F.count("*").alias("copies")), "ngram-copies")
    centers = gathered.groupBy("set").agg(F.collect_list("center").alias("centers")).join(first.select("set", "copies"), "set")
    meeting = (
        centers.select("set", "copies", "centers", F.explode("centers").alias("center"))
        .withColumn("met", F.filter("centers", lambda c: c < F.col("center"))).drop("centers")
        .join(pieces, "center").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("center", "set", "copies", "met", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    found = stored(
        meeting.join(grams, "set").groupBy("center", "low", "high").applyInArrow(_compare(percent), "a long, b long, n long"), "ngram-links")
    edges = (
        found.where("a <> b").select("a", "b").distinct().join(first.select(F.col("set").alias("a"), F.col("first").alias("src")), "a")
        .join(first.select(F.col("set").alias("b"), F.col("first").alias("dst")), "b").select("src", "dst")
    )
    linked = found.where("a = b").groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("n"))
    labels = component_labels(edges)
    groups = first.join(labels, F.col("first") == F.col("id"), "left").join(linked, "set", "left").select(
        "set", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sets.join(groups, "set", "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
