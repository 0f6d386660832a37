"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is the same within a component.

    Each round every node moves to its smallest neighbour and the links move with their ends, until
    none is left. Chains and stars shrink to a fraction each round. Links and labels stay in tables;
    only the question whether links are left reaches the driver.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy(F.col("a").alias("at")).agg(F.least("at", F.min("b")).alias("to")), "component-moves")
        labels = stored(
            labels.join(moves, F.col("root") == F.col("at"), "left").select("node", F.coalesce("to", "root").alias("root")), "component-labels"
        )
        ends = links.join(moves, F.col("a") == F.col("at")).select(F.col("to").alias("a"), "b")
        ends = ends.join(moves, F.col("b") == F.col("at")).select("a", F.col("to").alias("b"))
        links = stored(ends.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
