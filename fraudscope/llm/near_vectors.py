"""Near-duplicate embeddings through product-quantised inverted lists.

Vectors of one label are dealt into lists around coarse centres. What a centre leaves
over is coded by sub-vectors, each the nearest of 256 code words. A vector is compared
with every list that can hold a vector within the wanted similarity: entries of a list lie
on its centre's side of the plane halfway to the vector's own centre, so a list is left out
only if that plane is too far away. A table of distances to all code words gives approximate
distances by look-up, and since every entry carries its coding error, no entry within the
wanted similarity is missed there either. Candidates are ranked again by exact cosine.

No pair is lost, whatever the vectors. The price is that vectors without clusters are
compared with most of their label, so the work then grows with the square of a label.

Centres and code words come from a bounded sample; all vectors are indexed and all are queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.components import component_labels
from fraudscope.session import stored

#: Vectors that centres and code words are fitted on.
SAMPLE_ROWS = 20_000
#: Vectors for each list. Smaller lists leave out more of the table where vectors cluster, but copy each vector to more lists.
LIST_ROWS = 8192
PARTS, CODES = 8, 256
#: Entries of a list, and queries against it, that meet in one task; longer lists are compared block by block.
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    far = (centres**2).sum(axis=1) - 2 * x @ centres.T
    if k >= len(centres):
        return np.argsort(far, axis=1, kind="stable")
    near = np.argpartition(far, k - 1, axis=1)[:, :k]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable"), 1)


def _centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; an emptied centre stays where it was."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)[:, 0]
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def lists_to_compare(x: np.ndarray, centres: np.ndarray, reach: float) -> list[np.ndarray]:
    """For each vector its own list, then those that it is compared with for vectors within ``reach``.

    Of two lists that can hold such a pair, one side looks into the other.
    """
    own = _nearest(x, centres)[:, 0]
    far = (centres**2).sum(axis=1) - 2 * x @ centres.T
    far -= far[np.arange(len(x)), own][:, None]
    between = np.stack([np.sqrt(((centres - c) ** 2).sum(axis=1)) for c in centres])
    k, every = len(centres), np.arange(len(centres))
    ahead = (every - own[:, None]) % k
    asks = (2 * ahead < k) | ((2 * ahead == k) & (every > own[:, None]))
    asks &= (far <= 2 * reach * between[own]) & (ahead > 0)
    return [np.r_[o, np.flatnonzero(a)] for o, a in zip(own, asks)]


class Quantizer:
    """Coarse centres and residual code words for unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, lists)
        left = sample - self.centres[_nearest(sample, self.centres)[:, 0]]
        self.cuts = np.linspace(0, sample.shape[1], PARTS + 1).astype(int)
        self.words = [_centres(left[:, a:b], CODES, rounds=4) for a, b in zip(self.cuts, self.cuts[1:])]

    def coded(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and the length of what the codes leave over."""
        left = x - self.centres[home]
        codes = np.stack([_nearest(left[:, a:b], w)[:, 0] for a, b, w in zip(self.cuts, self.cuts[1:], self.words)], axis=1)
        back = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)
        return codes, np.sqrt(((left - back) ** 2).sum(axis=1))

    def distances(self, query: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Approximate distances of each query to each coded entry of a centre's list."""
        left, total = query - self.centres[centre], np.zeros((len(query), len(codes)), np.float32)
        for i, (a, b, w) in enumerate(zip(self.cuts, self.cuts[1:], self.words)):
            table = ((left[:, a:b] ** 2).sum(axis=1)[:, None] - 2 * left[:, a:b] @ w.T + (w**2).sum(axis=1)).astype(np.float32)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node that each of ``n`` nodes reaches over the links."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vector_groups(
    vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` per row.

    Two vectors are linked if their labels are equal and their cosine is ``similarity``
    or more. ``component_id`` is the smallest id reached over links, ``kept`` marks it.
    Rows with a null label or a vector that is null, empty, zero or holds nulls or
    non-finite numbers have no links. Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    v, numbers = F.col("vector"), F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), numbers.alias("vector"))
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull()).where(fine)
    # Equal vectors are one entry with a weight.
    entries = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("entry"), F.count("*").alias("weight")), "vectors")
    count, width = entries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"), F.lit(True).alias("kept"))

    def unit(column) -> np.ndarray:
        x = _matrix(column, width)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt((x**2).sum(axis=1, keepdims=True))

    sample = entries.select("vector").orderBy(F.xxhash64("entry")).limit(SAMPLE_ROWS).toArrow()
    quantizer = Quantizer(unit(sample["vector"]), lists=min(1024, count // LIST_ROWS + 1))
    reach = float(np.sqrt(2 - 2 * similarity)) + 1e-4
    shared = spark.sparkContext.broadcast(quantizer)

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                near = lists_to_compare(unit(batch.column(1)), shared.value.centres, reach)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.list_(pa.int64()))], ["entry", "probes"])

    probes = entries.select("entry", "vector").mapInArrow(deal, "entry long, probes array<long>")
    dealt = stored(entries.join(probes, "entry"), "vector-lists")
    home = F.col("probes")[0]
    blocks = dealt.groupBy("label", home.alias("list")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    places = dealt.select("*", F.explode("probes").alias("list")).join(blocks, ["label", "list"])
    held = places.where(F.col("list") == home).select(
        "label", "list", F.pmod(F.xxhash64("entry"), "blocks").cast("int").alias("block"), F.lit(0).alias("turn"), F.lit(True).alias("held"), "entry", "weight", "vector", home.alias("home"))
    turns = places.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("turns"))
    asking = places.join(turns, ["label", "list"]).select(
        "label", "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("entry"), "turns").cast("int").alias("turn"), F.lit(False).alias("held"), "entry", "weight", "vector", home.alias("home"))
    held = held.join(turns, ["label", "list"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns")

    def compare(table: pa.Table) -> pa.Table:
        q = shared.value
        mine = table["held"].to_numpy()
        ids, weight, x = table["entry"].to_numpy(), table["weight"].to_numpy(), unit(table["vector"])
        home = table["home"].to_numpy()
        centre = table["list"][0].as_py()
        d, a = np.flatnonzero(mine), np.flatnonzero(~mine)
        codes, error = q.coded(x[d], np.full(len(d), centre))
        i, j = np.nonzero(q.distances(x[a], centre, codes) <= reach + error)
        i, j = a[i], d[j]
        i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
        cosine = np.concatenate([np.einsum("nd,nd->n", x[i[k : k + 65536]], x[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        i, j = i[cosine >= similarity], j[cosine >= similarity]
        # Within a list each of the two finds the other; from another list only the query does, so the link is counted for both here.
        blind = home[i] != centre
        links = np.bincount(i, weights=weight[j], minlength=len(ids)) + np.bincount(j[blind], weights=weight[i[blind]], minlength=len(ids))
        nodes, at = np.unique(ids, return_inverse=True)
        root = nodes[_roots(at[i], at[j], len(nodes))]
        some = np.flatnonzero(links + np.bincount(j, minlength=len(ids)))
        return pa.table({"entry": ids[some], "links": links[some].astype(np.int64), "root": root[at[some]]})

    found = stored(
        held.unionByName(asking).groupBy("label", "list", "block", "turn").applyInArrow(compare, "entry long, links long, root long"), "vector-links")
    groups = component_labels(found.select(F.col("entry").alias("src"), F.col("root").alias("dst")))
    linked = (
        entries.join(found.groupBy("entry").agg(F.sum("links").alias("links")), "entry", "left").join(groups, F.col("entry") == F.col("id"), "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "entry").alias("component_id"))
    )
    out = rows.join(linked, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
