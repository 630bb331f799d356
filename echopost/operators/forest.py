"""Resolve each node's root by pointer jumping, in O(log depth) iterations."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from echopost.operators.skew import skew_join
from echopost.sources.scratch import materialize


def with_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null if its parent chain leads into a cycle.

    ``parent_col`` is null for a root and otherwise references an existing node. Each iteration rewrites
    only the nodes whose root is still unresolved.
    """
    nodes = materialize(nodes)
    is_root = col(parent_col).isNull()
    is_resolved = col("_rooted")
    initial = nodes.withColumns(
        {
            "root": coalesce(parent_col, node_col),
            "depth": (~is_root).cast("bigint"),
            "_rooted": is_root,
        }
    )
    children = unresolved = initial.where(~is_root)
    resolved_dfs = []
    while True:
        progress = Observation()
        counts = count_if(is_resolved).alias("rooted"), count_if(~is_resolved).alias(
            "climbing"
        )
        updated = materialize(
            _jump_pointers(unresolved, children, node_col).observe(progress, *counts)
        )
        children = reduce(DataFrame.unionByName, resolved_dfs, updated)
        # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes lead into cycles.
        if 0 in progress.get.values():
            break
        resolved_dfs.append(updated.where(is_resolved))
        unresolved = updated.where(~is_resolved)
    null_if_unresolved = {
        name: when(is_resolved, col(name)) for name in ("root", "depth")
    }
    return (
        initial.where(is_root)
        .unionByName(children)
        .withColumns(null_if_unresolved)
        .drop("_rooted")
    )


def _jump_pointers(
    unresolved: DataFrame, children: DataFrame, node_col: str
) -> DataFrame:
    """Replace each node's ancestor pointer with that ancestor's pointer, doubling the distance covered.

    An ancestor that is not in ``children`` is a root.
    """
    ancestors = children.select(
        col(node_col).alias("root"), struct("root", "depth", "_rooted").alias("_onward")
    )
    updates = {
        "root": coalesce("_onward.root", "root"),
        "depth": col("depth") + coalesce("_onward.depth", lit(0)),
        "_rooted": coalesce("_onward._rooted", lit(True)),
    }
    return (
        skew_join(unresolved, ancestors, ["root"], node_col)
        .withColumns(updates)
        .drop("_onward")
    )
