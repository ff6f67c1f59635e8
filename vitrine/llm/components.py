"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node that has a link.

    ``links`` has two columns of one type; direction, repeats and loops don't
    matter. Each round ties a node's larger neighbours, then its smaller ones,
    to the smallest it knows, which leaves stars after a number of rounds that
    grows with the logarithm of the graph. Every round is written to the
    checkpoint folder, and no round gathers a node's neighbours in one place.
    """
    a, b = links.columns
    edges = _tied(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    before = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = _tied(both.join(least, "high").where(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.least("least", "high").alias("low")
        ))
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        edges = _tied(larger.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge")
        ).select("edge.*"))
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _tied(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") != F.col("low")).distinct()
