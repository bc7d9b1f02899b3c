"""Connected components of an edge table, without collecting edges anywhere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamsight.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the edges (a, b); component is its smallest id.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of rounds grows with the logarithm of the longest path.  Edges with
    a null end and loops count for nothing.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .where("a is not null and b is not null and hi > lo").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (links.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component"))
                    .unionByName(links.select(F.col("lo").alias("id"), F.col("lo").alias("component"))
                                 .distinct()))
        before = state
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(
            F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        links = stored(large.join(least, "hi").where("lo > m").select(
            F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", F.col("m").alias("lo"))).distinct())
