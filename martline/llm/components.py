"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v); a component is named by its least node.

    Links are rewired in turns: each node's larger neighbours, then its smaller
    ones, are tied to the least node in reach, until every component is a star. A turn
    is two joins whose sides are split by AQE where one node has very many links.
    """
    links = written(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        tied = larger.join(least, "u")
        smaller = tied.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m")).distinct()
        links = written(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
