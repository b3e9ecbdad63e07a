"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for every linked node.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs the larger neighbours of every node
    on its least neighbour, then the smaller ones; both steps are a grouped minimum and a join, so
    no node's neighbours are ever gathered.  The passes end when the links stay as they are.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = stored(inward.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
