"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node named by a link; the component is its smallest node.

    ``links`` has two columns of one type; direction, repeats, self links and
    NULL ends do not matter. Each round first hangs a node's larger neighbours
    on its smallest one, then does the same for the smaller neighbours, so long
    chains fold up in a logarithmic number of rounds. A round keeps at most as
    many links as it was given, and is written to the checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    given = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull())
    nodes_alone = given.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    held = materialize(given.where("high != low").distinct())
    before = None
    while True:
        after = held.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            break
        before = after
        ends = held.unionByName(held.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = ends.groupBy("high").agg(F.min("low").alias("_min")).select(
            F.col("high").alias("low"), F.least("high", "_min").alias("_min"))
        larger = held.join(least, "low").select("high", F.col("_min").alias("low")).where("high != low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("_min"))
        smaller = larger.join(least, "high").select(F.col("low").alias("high"), F.col("_min").alias("low"))
        held = materialize(
            smaller.unionByName(least.select("high", F.col("_min").alias("low"))).where("high != low").distinct())
    stars = held.select(F.col("high").alias("node"), F.col("low").alias("component"))
    tops = held.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(tops).unionByName(nodes_alone).groupBy("node").agg(F.min("component").alias("component"))
