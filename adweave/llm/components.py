"""Connected components of an undirected link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b`` long) with the smallest node of their component.

    Returns ``node, component``.  Each round gives a node the smallest label
    among its neighbors and then the label of that label, so a chain halves per
    round.  Labels are checkpointed to the shared folder, so a lost executor
    costs one round at most.  Null ends and self-links add no link; an empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    clean = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).filter("a <> b")
    both = clean.union(clean.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("component"))
        heads = lower.select(F.col("node").alias("component"), F.col("component").alias("head"))
        after = lower.join(heads, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("head", "component")).alias("component")).checkpoint()
        labels = after.select("node", "component")
        if after.filter("old <> component").isEmpty():
            return labels
