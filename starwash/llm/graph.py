"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwash.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    Alternating large-star and small-star steps: every node hands its neighbours over to the
    smallest one that it knows, until only stars are left. The number of rounds grows with the
    logarithm of the longest chain; each is an aggregate and a join and is written down, so
    no lineage builds up and nothing is collected but a count and a checksum.
    """
    def lower(df: DataFrame) -> DataFrame:
        return df.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()

    pairs = stored(lower(edges.select(F.col(a).alias("high"), F.col(b).alias("low"))), "components")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = state
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.first("high")).alias("top"))
        large = lower(both.where("low > high").withColumnRenamed("high", "node").join(least, "node")
                          .select(F.col("low").alias("high"), F.col("top").alias("low")).unionByName(
                              pairs.join(least, F.col("low") == F.col("node")).where("top = low").select("high", "low")))
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("top"))
        small = (large.withColumnRenamed("high", "node").join(least, "node")
                      .select(F.explode(F.array(F.struct(F.col("node").alias("high"), F.col("top").alias("low")),
                                                F.struct(F.col("low").alias("high"), F.col("top").alias("low")))).alias("e")).select("e.*"))
        pairs = stored(lower(small), "components")
