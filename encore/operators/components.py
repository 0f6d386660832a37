"""Groups of values that are linked directly or through a chain of others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def smallest_of_group(links: DataFrame) -> DataFrame:
    """``(value, smallest)``: for every value in ``links (value, other)`` the smallest one it is linked with.

    Each round, every value points at the smallest value known to itself and its neighbours, and then at
    what that one points at. The second step doubles the distance a label travels, so long chains need few
    rounds. Each round is checkpointed, and only the number of changed labels reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.unionByName(links.select(F.col("other").alias("value"), F.col("value").alias("other"))).distinct().checkpoint()
    labels = links.groupBy("value").agg(F.least("value", F.min("other")).alias("smallest")).checkpoint()
    changed = True
    while changed:
        of = labels.select(F.col("value").alias("other"), F.col("smallest").alias("found"))
        near = links.join(of, "other").select("value", "found")
        # A value also tells the one it points at, so that whole groups move and not only their edge.
        told = links.join(of, "other").join(labels, "value").select(F.col("smallest").alias("value"), "found")
        offers = near.unionByName(told).groupBy("value").agg(F.min("found").alias("found"))
        hooked = labels.join(offers, "value", "left").select("value", F.least("smallest", "found").alias("next"), F.col("smallest").alias("before")).checkpoint()
        at = hooked.select(F.col("value").alias("next"), F.col("next").alias("after"))
        moved = hooked.join(at, "next").select("value", F.col("after").alias("smallest"), "before").checkpoint()
        changed = not moved.where("smallest <> before").isEmpty()
        labels = moved.drop("before")
    return labels
