"""Connected components of an edge table, by large-star / small-star rounds.

The alternating rounds of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014): each is a few grouped aggregates and equi-joins over
the edge table, and their number grows with the logarithm of the component
size rather than with its diameter. Every round is checkpointed into the
shared folder, so a lost executor recomputes one round only.

Ids need only be unique within ``keys``: with a grid's id as a key, all grids are
labelled at once and none of their cells needs an id of its own across grids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import cut_lineage


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    both = edges.unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy(*keys, "src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(low, [*keys, "src"])
        .where(F.col("dst") > F.col("src"))
        .select(*keys, F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    oriented = edges.select(
        *keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy(*keys, "src").agg(F.min("dst").alias("m"))
    joined = oriented.join(low, [*keys, "src"])
    to_min = joined.where(F.col("dst") != F.col("m")).select(*keys, F.col("dst").alias("src"), F.col("m").alias("dst"))
    return to_min.unionByName(joined.select(*keys, "src", F.col("m").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and order-free hashes of them: equal for two rounds when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64(*edges.columns)), F.sum(F.hash(*edges.columns))).first())


def component_labels(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, id, component)`` for every end of an edge; component is the smallest id that it reaches.

    ``edges`` has long columns ``src`` and ``dst`` besides the keys, which must not be
    null. An edge from an id to itself says nothing and gives no row.
    """
    current = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    before, state = None, _state(current)
    while state != before and state[0]:
        current = cut_lineage(_small_star(_large_star(current, keys), keys))
        before, state = state, _state(current)
    # Every edge now points from a vertex to the smallest id of its component.
    labels = current.select(*keys, F.col("src").alias("id"), F.col("dst").alias("component"))
    return labels.unionByName(current.select(*keys, F.col("dst").alias("id"), F.col("dst").alias("component"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, id, component)`` for every row of ``vertices`` (the keys and a long column ``id``).

    Vertices without edges are their own component.
    """
    labels = component_labels(edges, keys)
    return vertices.select(*keys, "id").join(labels, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce("component", "id").alias("component")
    )
