"""Connected components of links between ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest id reachable from every id that has a link.

    ``links`` has the columns ``a`` and ``b``; ``store`` writes a table to a
    shared folder and reads it back, which keeps the plan short and survives
    lost executors.  Each round takes the smallest label among the neighbours
    and then the label of that label, so long chains shorten quickly.
    Returns ``id`` and ``component``.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        lowered = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        of_label = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = store(lowered.join(of_label, "next", "left").select(
            "id", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("component")).alias("moved")))
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
