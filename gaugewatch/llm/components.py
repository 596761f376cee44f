"""Connected components of a large graph, as repeated joins of its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewatch.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it is linked with, for each id in edges (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest neighbour.  Each round's edges are written out.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = staged(links, "component_links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select("u", "v").union(links.select("v", "v")).distinct().toDF("id", "component_id")
        before = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = staged(smaller.union(least).distinct(), "component_links")
