"""Hard negatives: rows of other labels that score close to an anchor's positives.

A score is an inner product. Every vector is cut into segments whose mean and
deviation are kept beside it. Within a segment the product of two vectors differs
from the product of their means by at most the product of their deviations, so a
few numbers bound a score from both sides. Pairs whose bounds miss the wanted range
are dropped, the others get finer segments, and only what remains is scored exactly.

Anchors and rows meet in cells, each one block of anchors and one slice of the
rows. A task holds the anchors of its cell, lets the rows pass by in batches and
keeps the best few for each anchor, so its memory depends on neither table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import stored

#: Segments of a vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors that a task holds.
BLOCK_ANCHORS = 1 << 16
#: Anchors that are compared with a batch of rows at a time.
TILE = 256

_FOUND = "anchor_id long, key long, other_id long, score long"


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def summaries(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean (times the root of the length) and deviation of every segment of each row of ``x``.

    For rows a and b, ``mean_a @ mean_b`` differs from ``a @ b`` by at most ``deviation_a @ deviation_b``.
    """
    parts = x.reshape(len(x), segments, -1)
    mean = parts.mean(axis=2)
    return mean * np.sqrt(parts.shape[2]), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))


class _Anchors:
    """The anchors of a cell with the best rows found so far for each of their score ranges."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, scale: int, keep: int, same_label: bool):
        table = pa.Table.from_batches(batches).combine_chunks().sort_by("label")  # a tile then needs rows of few labels
        column = lambda name: table[name].combine_chunks()
        self.keep, self.same_label = keep, same_label
        self.ids, self.labels = column("id").to_numpy(), column("label").to_numpy()
        self.x = _matrix(column("vector"), width, scale)
        self.levels = [summaries(self.x, s) for s in SEGMENTS]
        self.longest = np.sqrt((self.x**2).sum(axis=1)).max()
        ranges = column("ranges")
        sizes = np.diff(ranges.offsets.to_numpy())
        there = np.arange(sizes.max()) < sizes[:, None]
        field = lambda name, fill: self._spread(there, ranges.flatten().field(name).to_numpy(), fill)
        self.keys, self.low, self.high = field("key", 0), field("low", np.inf), field("high", -np.inf)
        self.best = np.full((*there.shape, keep), -np.inf)
        self.found = np.zeros((*there.shape, keep), dtype=np.int64)

    @staticmethod
    def _spread(there: np.ndarray, values: np.ndarray, fill: float) -> np.ndarray:
        out = np.full(there.shape, fill, dtype=np.int64 if fill == 0 else np.float64)
        out[there] = values
        return out

    def meet(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Take the rows of a batch into account."""
        levels = [summaries(x, s) for s in SEGMENTS]
        slack = 1e-6 + 1e-9 * self.longest * np.sqrt((x**2).sum(axis=1)).max(initial=0)  # for rounding in the bounds
        for start in range(0, len(self.ids), TILE):
            t = slice(start, start + TILE)
            least = np.maximum(self.low[t], self.best[t, :, -1])
            floor, ceiling = least.min(axis=1)[:, None] - slack, self.high[t].max(axis=1)[:, None] + slack
            rows = np.flatnonzero(np.isin(labels, self.labels[t])) if self.same_label else np.arange(len(ids))
            for (mean, deviation), (row_mean, row_deviation) in zip([(m[t], d[t]) for m, d in self.levels], levels):
                middle, reach = mean @ row_mean[rows].T, deviation @ row_deviation[rows].T
                rows = rows[((middle + reach >= floor) & (middle - reach <= ceiling)).any(axis=0)]
            if len(rows):
                scores = self.x[t] @ x[rows].T
                wanted = (self.labels[t, None] == labels[rows]) == self.same_label
                wanted &= self.ids[t, None] != ids[rows]
                for k in range(least.shape[1]):
                    self._keep_best(t, k, np.where(wanted & (scores >= least[:, k, None]) & (scores <= self.high[t, k, None]), scores, -np.inf), ids[rows])

    def _keep_best(self, t: slice, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = self.keep
        if scores.shape[1] > keep:
            last = np.partition(scores, -keep, axis=1)[:, -keep, None]
            anchor, row = np.nonzero((scores >= last) & (scores > -np.inf))
        else:
            anchor, row = np.nonzero(scores > -np.inf)
        if not len(anchor):
            return
        n = len(scores)
        anchors = np.concatenate([np.repeat(np.arange(n), keep), anchor])
        values = np.concatenate([self.best[t, k].ravel(), scores[anchor, row]])
        found = np.concatenate([self.found[t, k].ravel(), ids[row]])
        order = np.lexsort((found, -values, anchors))
        first = np.searchsorted(anchors[order], np.arange(n))
        order = order[(first[:, None] + np.arange(keep)).ravel()]
        self.best[t, k], self.found[t, k] = values[order].reshape(n, keep), found[order].reshape(n, keep)

    def result(self) -> pa.RecordBatch:
        anchor, key, place = np.nonzero(self.best > -np.inf)
        columns = [self.ids[anchor], self.keys[anchor, key], self.found[anchor, key, place], self.best[anchor, key, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "key", "other_id", "score"])


def _best_rows(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, width: int, scale: int, keep: int, same_label: bool) -> DataFrame:
    """``(anchor_id, key, rank, other_id, score)``: for every range of an anchor the best ``keep`` rows in it.

    ``anchors`` has the columns of ``rows`` and ``ranges``, an array of (key, low, high).
    """
    blocks = -(-n_anchors // BLOCK_ANCHORS)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # No more slices than rows for each anchor, or else sending the anchors outweighs comparing them.
    slices = max(1, min(-(-tasks // blocks), n_rows // min(n_anchors, BLOCK_ANCHORS)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n, cell: F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), cell)).alias("cell")
    held = anchors.select(each(slices, lambda i: part(blocks) * slices + i), "id", "label", "vector", "ranges")
    passing = rows.select(each(blocks, lambda i: i * slices + part(slices)), "id", "label", "vector", F.lit(None).cast(anchors.schema["ranges"].dataType).alias("ranges"))
    cells = held.unionByName(passing).repartitionById(blocks * slices, "cell").sortWithinPartitions(F.col("ranges").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in batches:
            n = len(batch) - batch["ranges"].null_count  # anchors come first
            if n:
                waiting.append(batch.slice(0, n))
            if n < len(batch) and (waiting or block):
                block = block or _Anchors(waiting, width, scale, keep, same_label)
                waiting, batch = [], batch.slice(n)
                block.meet(batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], width, scale))
        if block:
            yield block.result()

    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "other_id")
    found = cells.select("id", "label", "vector", "ranges").mapInArrow(run, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each anchor.

    Components are multiplied by ``scale`` and rounded down, which makes scores whole
    numbers that any machine agrees on (exact up to 2**53). An anchor's positives are its
    ``positives`` best rows of the same label; the negatives of each are the best
    ``negatives`` rows of other labels that score between the two ``percent`` of the
    positive's score. Equal scores are ordered by id.

    Rows without id or label, and vectors that are null or hold a null or a non-finite
    component, take no part. Shorter vectors are filled up with zeros. Of rows with the same
    id the one with the smallest label, then vector, counts. Ids and labels are whole numbers.
    An anchor without positives or negatives gives no row.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "mined-vectors")
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    finest = SEGMENTS[-1]
    size = n_rows, max(1, n_anchors), max(1, -(-(width or 0) // finest)) * finest, scale

    a_range = lambda key, low, high: F.struct(key.cast("long").alias("key"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anchors = rows.where("is_anchor")
    anyone = F.array(a_range(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = stored(
        _best_rows(rows, anchors.withColumn("ranges", anyone), *size, positives, True)
        .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = F.ceil(F.col("positive_score") * percent[0] / 100), F.floor(F.col("positive_score") * percent[1] / 100)
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(a_range(F.col("positive_id"), low, high)).alias("ranges"))
    found = _best_rows(rows, anchors.join(ranges, "id"), *size, negatives, False)
    return found.withColumnRenamed("key", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
