"""Connected components of a graph of links, by spreading smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``.  In each step every id takes
    the smallest label among its neighbours and then that label's own label,
    so paths shorten by half or more.  Labels are summed up before each
    shuffle, which keeps an id with very many links from filling one task.
    """
    both = work.save(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                     f"{name}-links")
    labels = work.save(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                       .select("id", F.least("id", "near").alias("component")), f"{name}-0")
    step = 0
    while True:
        step += 1
        heard = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard")))
        lower = labels.join(heard, "id").select("id", F.col("component").alias("old"), F.least("component", "heard").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        spread = work.save(lower.join(jump, "via").select("id", F.least("via", "beyond").alias("component"), "old"), f"{name}-{step}")
        work.discard(f"{name}-{step - 1}")
        labels = spread.select("id", "component")
        if spread.where("component <> old").isEmpty():
            return labels
