"""Connected components over a bipartite node-hub graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.skew import crowded_keys, look_up
from carelens.session import shared_dir


def components_through_hubs(links: DataFrame, node: str, hub: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``links`` holds (node, hub) pairs; two nodes are connected when they share a
    hub, transitively.  A round has three steps, each of which only lowers
    labels:

    * jump: a node takes the label of its label;
    * spread: a node takes the least label found at any of its hubs;
    * hook: the node that a label names takes the least label that its former
      followers have just found, so whole groups merge at once.

    Hooking keeps the number of rounds near the logarithm of the longest chain,
    also when ids are scattered along it.  Aggregations are combined map-side, and
    labels and hubs shared by a large part of all nodes are looked up where those
    nodes lie, so a giant group never meets in one task.  Each
    round's labels are checkpointed to the shared folder, which cuts the lineage
    and survives lost executors.

    Labels are always ids of nodes in the same component, so when a round
    changes nothing, every component carries its smallest id.

    Output: node, component.
    """
    labels, _ = label_components(links, node, hub)
    return labels


def label_components(links: DataFrame, node: str, hub: str) -> tuple[DataFrame, int]:
    """As ``components_through_hubs``, with the number of rounds it took."""
    shared_dir(links.sparkSession)
    edges = links.select(F.col(node).alias("n"), F.col(hub).alias("h")).dropna().distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n"))
    busy_hubs, rounds = crowded_keys(edges, "h"), 0
    while True:
        rounds += 1
        far = labels.select(F.col("n").alias("label"), F.col("label").alias("far"))
        jumped = look_up(labels, "label", far, "far", crowded_keys(labels, "label") if rounds > 1 else [], "n")
        jumped = jumped.select("n", F.col("label").alias("old"), F.least("label", "far").alias("label"))
        near = edges.join(jumped.select("n", "label"), "n").groupBy("h").agg(F.min("label").alias("low"))
        spread = look_up(edges, "h", near, "low", busy_hubs, "n").groupBy("n").agg(F.min("low").alias("label"))
        moved = spread.join(jumped.select("n", "old", F.col("label").alias("former")), "n")
        hooks = moved.groupBy(F.col("former").alias("n")).agg(F.min("label").alias("hook"))
        labels = (
            moved.join(hooks, "n", "left")
            .select("n", F.least("label", "hook").alias("label"), (F.least("label", "hook") < F.col("old")).alias("moved"))
            .checkpoint()
        )
        if labels.filter("moved").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component")), rounds
