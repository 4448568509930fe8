"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, xxhash64

from choicespark.llm.scratch import materialise

# Number of initial steps that contract towards the smallest node id, which is enough for most graphs. Later steps
# pick the node by hash, so that even a chain of increasing ids shrinks by a constant factor each time.
_PLAIN_STEPS = 2


def connected_components(input_edges: DataFrame, step: int = 0) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``), a != b, with its ``component``: the smallest reachable node.

    Each step merges all nodes that pick the same representative within two hops, so a star contracts in one step.
    High-degree nodes need only partial aggregates and skewed joins that Spark can split.
    """
    edges = materialise(
        input_edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return edges.toDF("node", "component")

    labels = _contract_neighbourhoods(edges, step)
    for endpoint in ("a", "b"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    components = connected_components(edges, step + 1).toDF("label", "component")
    if components.isEmpty():
        return labels.toDF("node", "component")
    return materialise(
        labels.join(components, "label", "left").selectExpr(
            "node", "nvl(component, label) AS component"
        )
    )


def _contract_neighbourhoods(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to the ``label`` of its contracted node. A component's smallest node is its own label."""

    def pick_label(column: str) -> Column:
        return min_by(
            column, column if step < _PLAIN_STEPS else xxhash64(lit(step), column)
        ).alias("label")

    adjacency = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    one_hop_labels = materialise(adjacency.groupBy("node").agg(pick_label("other")))
    labels = materialise(
        adjacency.join(one_hop_labels.toDF("other", "label"), "other")
        .groupBy("node")
        .agg(pick_label("label"))
    )
    if step < _PLAIN_STEPS:
        return labels
    min_nodes = materialise(
        labels.groupBy("label").agg(F.min("node").alias("smallest"))
    )
    return materialise(
        labels.join(min_nodes, "label").selectExpr("node", "smallest AS label")
    )
