"""Connected components by randomised contraction.

Each round every node picks, from itself and its neighbours, the node with the
smallest hash under that round's seed. Edges are then redrawn between the
picked nodes, and those that have become loops or repeats disappear. In
expectation a fixed share of the nodes goes in every round, whatever the
shape of the graph, so a chain of n nodes takes about log n rounds and not n.

Each round's picks and edges are checkpointed to the shared folder: the
lineage stays short, a lost executor recomputes one round, and joins with a
hot node get an exchange on both sides, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.session import checkpointed


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node that has an edge.

    ``edges`` has columns ``src`` and ``dst`` of one type, in any direction
    and with repeats; loops give their node no label. Returns ``node`` and
    ``label``.
    """
    edges = checkpointed(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    picks: list[DataFrame] = []
    while not edges.isEmpty():
        def order(node, seed=len(picks)):
            return F.xxhash64(F.lit(seed), node)

        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min_by("dst", order("dst")).alias("other"))
        pick = checkpointed(nearest.select(
            F.col("src").alias("node"),
            F.when(order("other") < order("src"), F.col("other")).otherwise(F.col("src")).alias("label"),
        ))
        picks.append(pick)
        edges = checkpointed(
            edges.join(pick.select(F.col("node").alias("src"), F.col("label").alias("a")), "src")
            .join(pick.select(F.col("node").alias("dst"), F.col("label").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
        )
    if not picks:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    labels = picks.pop()
    while picks:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("later"))
        labels = checkpointed(
            picks.pop().join(later, "label", "left").select("node", F.coalesce("later", "label").alias("label")))
    smallest = checkpointed(labels.groupBy("label").agg(F.min("node").alias("smallest")))
    return labels.join(smallest, "label").select("node", F.col("smallest").alias("label"))


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Component label (the smallest node) for every node, linked through shared signatures.

    ``nodes`` has a column ``node``; ``pairs`` has ``node`` and ``sig``. Nodes
    that share no signature are components of their own. A signature shared
    by k nodes adds k links to the smallest of them, never k² links.
    """
    pairs = checkpointed(pairs.select("node", "sig").distinct())
    first = checkpointed(pairs.groupBy("sig").agg(F.min("node").alias("dst"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    labels = component_labels(pairs.join(first, "sig").select(F.col("node").alias("src"), "dst"))
    return (
        nodes.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("label", "node").alias("label"))
    )
