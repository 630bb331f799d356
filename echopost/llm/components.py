"""Connected components of an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``component_id``, the smallest id in its component.

    The smallest id itself has no output row. Each iteration points every node to its smallest neighbour's
    smallest neighbour and rewires its other edges to the nodes their endpoints point to. Path lengths halve,
    so the iteration count is logarithmic in them. The edge count never grows, and high-degree nodes are salted.
    """
    high, low = col("high"), col("low")
    edges = materialize(_normalize_edges(edge_list, *map(col, edge_list.columns)))
    while True:
        parents = materialize(
            edges.groupBy("high").agg(
                F.min(low).alias("parent"), count("*").alias("degree")
            )
        )
        grandparents = parents.select(
            high.alias("low"), col("parent").alias("grandparent")
        )
        if (
            edges.join(grandparents, "low")
            .select(high)
            .union(parents.where(col("degree") > 1).select(high))
            .isEmpty()
        ):
            return edges.select(high.alias("id"), low.alias("component_id"))
        with_ancestors = skew_join(
            skew_join(edges, grandparents, ["low"], "high"), parents, ["high"], "low"
        )
        new_endpoints = when(low == col("parent"), high).otherwise(
            col("parent")
        ), coalesce("grandparent", low)
        prev_edges = edges
        edges = materialize(_normalize_edges(with_ancestors, *new_endpoints))
        release(prev_edges, parents)


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.where(src != dst).select(*endpoints).distinct()
