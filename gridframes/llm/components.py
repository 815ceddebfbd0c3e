"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframes.plans.materialize import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has columns ``a`` and ``b`` (repeats and loops do no harm). The
    result has one row per id in a link: ``id`` and ``component``. Every round
    takes the smallest label among the neighbours and then the label of that
    label, so the distance covered doubles; a round's table is written before
    the next one starts. Sums over an id with many links are combined before
    the shuffle.
    """
    both = work.keep(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")))
    labels = work.keep(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                       .select("id", F.least("id", "m").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        met = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        jumped = (met.join(labels.select(F.col("id").alias("step"), F.col("component").alias("root")), "step", "left")
                  .select("id", "old", F.least("step", F.coalesce("root", "step")).alias("component")))
        new = work.keep(jumped)
        if new.where("component <> old").isEmpty():
            work.drop(both, labels)
            return new.select("id", "component")
        work.drop(labels)
        labels = new
