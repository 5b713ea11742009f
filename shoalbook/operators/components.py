"""Connected components over edge lists and over nodes that share keys.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain, which takes
a logarithmic number of iterations regardless of the graph's diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoalbook.operators.joins import (
    is_broadcastable,
    broadcast_if_small_result,
    join_null_safe,
)
from shoalbook.operators.lineage import checkpoint


def connected_components(
    node_keys: DataFrame, node_col: str, key_col: str, label_col: str
) -> DataFrame:
    """Label each node with the smallest node it is transitively connected to by shared keys.

    ``node_keys`` contains (node, key) pairs. Null keys create no edges, and isolated nodes are
    excluded from the result.
    """
    return find_component_roots(build_edges_by_key(node_keys, node_col, key_col)).toDF(
        node_col, label_col
    )


def build_edges_by_key(node_keys: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connect each key's nodes to the smallest one, so a hot key adds only one edge per node."""
    keyed_nodes = node_keys.select(col(node_col).alias("a"), key_col).filter(
        col(key_col).isNotNull()
    )
    min_nodes = (
        keyed_nodes.groupBy(key_col)
        .agg(F.min("a").alias("b"), F.max("a").alias("_largest"))
        .filter(col("b") != col("_largest"))
    )
    return join_null_safe(
        keyed_nodes, broadcast_if_small_result(min_nodes), [key_col]
    ).select("a", "b")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to its component's minimum, ``root``."""
    edges = edges.toDF("a", "b")
    merge_history = []
    for iteration in count():
        edges = checkpoint(edges.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break
        merges = checkpoint(_compute_merge_targets(edges, iteration))
        merge_history.append(merges)
        merges = broadcast(merges) if is_broadcastable(merges) else merges
        edges = (
            edges.join(merges.toDF("a", "to_a"), "a")
            .join(merges.toDF("b", "to_b"), "b")
            .select(
                least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b")
            )
        )

    members = merge_history.pop() if merge_history else edges.toDF("node", "to")
    for merges in reversed(merge_history):
        members = merges.join(
            broadcast_if_small_result(members.toDF("to", "later")), "to", "left"
        ).select("node", coalesce("later", "to").alias("to"))
    members = checkpoint(members)
    roots = members.groupBy("to").agg(F.min("node").alias("root"))
    return join_null_safe(members, broadcast_if_small_result(roots), ["to"]).select(
        "node", "root"
    )


def _compute_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a target ``to``: the lowest-ranked of itself and its neighbours.

    Odd iterations rank nodes by hash. Even iterations pick the smallest node, which contracts a
    star graph in one step.
    """
    ranks = (
        struct(
            (xxhash64(lit(iteration), endpoint) if iteration % 2 else lit(0)).alias(
                "lot"
            ),
            col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    symmetric_edges = edges.union(edges.select("b", "a"))
    return (
        symmetric_edges.groupBy("a")
        .agg(F.min(least(*ranks))["node"])
        .toDF("node", "to")
    )
