"""Connected components by randomised contraction.

Each iteration merges every node into its minimum-hash neighbour, shrinking any graph by a constant
factor, so even a long chain takes a logarithmic number of iterations. See Bögeholz, Brand and
Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.runtime import materialize, release


def with_component(memberships: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Add ``component``, a label shared by all nodes connected through common link keys.

    ``memberships`` is read several times, so it should be materialized.
    """
    node_links = memberships.select(link_col, F.col(node_col).alias("a"))
    # Connecting each node to one hub per link key gives the same components as all pairs would.
    hubs = node_links.groupBy(link_col).agg(_min_by_hash("a", 0).alias("b"))
    labels = component_labels(lookup_join(node_links, hubs, link_col).select("a", "b"))
    return relabel(memberships, node_col, labels, "component")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` in an edge list of ``a`` and ``b``."""
    parent_maps: list[DataFrame] = []
    edges = _materialize_distinct_edges(edges)
    while not parent_maps or not edges.isEmpty():
        parents = _select_parents(edges, len(parent_maps))
        parent_maps.append(parents)
        contracted = relabel(relabel(edges, "a", parents, "a"), "b", parents, "b")
        previous_edges = edges
        edges = _materialize_distinct_edges(contracted)
        release(previous_edges)
    labels = parent_maps[-1]
    for parents in reversed(parent_maps[:-1]):
        labels = relabel(parents, "label", labels, "label")
    labels = materialize(labels)
    release(edges, *parent_maps)
    return labels


def relabel(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the label of ``node_col``, falling back to the node itself."""
    joined = lookup_join(df, labels.toDF(node_col, "_label"), node_col)
    return joined.withColumn(output_col, F.coalesce("_label", node_col)).drop("_label")


def _min_by_hash(node_col: str, seed: int) -> Column:
    return F.min_by(node_col, F.xxhash64(F.lit(seed), node_col))


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.filter(F.col("a") != F.col("b")).distinct())


def _select_parents(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = F.array("a", "b")
    neighbours = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", F.explode("ends").alias("near"))
    return materialize(
        neighbours.groupBy("node").agg(_min_by_hash("near", iteration).alias("label"))
    )
