"""Connected components of a link table, as a distributed iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodgeguard.sources.intermediate import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); component is its smallest node.

    Each pass gives a node the smallest label among itself and its neighbours, then
    follows labels one step (the label's own label), so long chains shrink
    geometrically.  Minima are combined before the shuffle and every table is stored
    between passes, so a hub with very many links stays a splittable join.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .select(F.col("a").alias("node"), "component"))
        best = stored(labels.union(heard).groupBy("node").agg(F.min("component").alias("near")), "nearest")
        roots = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = stored(best.join(roots, "near", "left")
                       .select("node", F.least("near", "far").alias("component")), "labels")
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").where("component < before")
        if changed.isEmpty():
            return after
        labels = after
