"""Connected components of an edge table, by turning it into stars.

Each turn connects the larger neighbours of every node to the smallest one it knows, then the
smaller ones. The number of edges never grows, and the result is one star around the smallest
node of each component. Edges stay in tables of the shared scratch folder throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.session import scratch_dir

EDGES = "node long, hub long"


def _star(pairs: DataFrame, least: DataFrame) -> DataFrame:
    return pairs.join(least, "node").select(F.col("other").alias("node"), "hub").where("node > hub").distinct()


def stars(edges: DataFrame) -> DataFrame:
    """(node, hub) for every node that is connected to a smaller one; ``edges`` has (node, hub) in any order."""
    spark = edges.sparkSession
    edges = edges.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).where("node > hub").distinct()
    before = None
    while True:
        both = edges.select("node", F.col("hub").alias("other")).union(edges.select(F.col("hub").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("hub"))
        large = _star(both.where("other > node"), least)
        smaller = large.toDF("node", "other")
        least = smaller.groupBy("node").agg(F.min("other").alias("hub"))
        edges = _star(smaller, least).union(least.select("node", "hub")).distinct()
        path = scratch_dir(spark, "stars")
        edges.write.parquet(path)
        edges = spark.read.schema(EDGES).parquet(path)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "hub")), F.sum(F.hash("node", "hub"))).first()
        if now == before:
            return edges
        before = now
