"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationclimate.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node but that smallest.

    ``links`` has two columns of integers. Each pass ties the larger neighbours
    of a node to its smallest one, then the smaller neighbours likewise, until
    every component is a star. A pass is a minimum and a join per node, so no
    node's neighbours are gathered; the links of each pass are written out.
    """
    a, b = links.columns
    stars = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    seen = None
    while (mark := _mark(stars)) != seen:
        seen = mark
        both = stars.union(stars.select("component", "node"))
        low = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
        larger = both.join(low, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("low").alias("component"))
        low = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(low, "node").where("component != low").select("component", "low")
        stars = stored(smaller.union(low).toDF("node", "component").distinct(), "links")
    return stars


def _mark(links: DataFrame) -> tuple:
    """A number pair that tells one set of links from another."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
