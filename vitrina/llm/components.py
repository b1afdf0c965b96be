"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is joined to by ``edges`` (``a``, ``b``).

    All nodes of one label take the smallest label that any of them sees
    among its neighbours, then the label of that label, until nothing
    changes; long chains therefore close in a number of turns that grows
    with the logarithm of their length.  Labels are written to the checkpoint folder each turn, so a
    lost executor costs one turn at most.  They are read back as a table:
    a checkpoint would keep Spark's estimate of its size, a product of the
    estimates of all joined tables, which has three times the digits after
    each turn and fills the driver's memory within twenty.  Edges with a
    null end are ignored; an edge from a node to itself makes it a
    component.
    """
    known = edges.where("a is not null and b is not null").select("a", "b")
    both = stored(known.union(known.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")
        )
        lowest = lower.groupBy("_old").agg(F.min("_new").alias("_new"))
        jump = labels.select(F.col("node").alias("_new"), F.col("component").alias("_next"))
        followed = lowest.join(jump, "_new").select("_old", F.least("_new", "_next").alias("component"))
        turned = stored(lower.select("node", "_old").join(followed, "_old"), "labels")
        labels = turned.drop("_old")
        if turned.where("component <> _old").isEmpty():
            return labels
