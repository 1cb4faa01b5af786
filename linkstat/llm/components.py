"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``label``, one row per node of a link between two
    different nodes; a table without such links gives no rows.  Null ends
    are ignored.

    Each pass takes the smallest label among a node's neighbours, then
    follows labels once more, so a chain shortens by half and more a pass.
    Minima are combined before the shuffle, so a node with very many links
    costs no more than its links.  Passes are cut by reliable checkpoints.
    """
    links = links.where(F.col("a") != F.col("b")).select("a", "b")
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = (both.groupBy(F.col("a").alias("node"))
              .agg(F.min("b").alias("near"))
              .select("node", F.least("node", "near").alias("label")).checkpoint())
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("label").alias("near")))
        closer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.least("label", "near").alias("via"),
                          F.col("label").alias("old")))
        target = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = (closer.join(target, "via")
                 .select("node", F.least("via", "next").alias("label"), "old").checkpoint())
        labels = moved.select("node", "label")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels
