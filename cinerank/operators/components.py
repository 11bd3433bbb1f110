"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def heads(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b) the node of its neighbourhood that comes first in
    a fixed random order, itself included: id and head."""
    both = links.union(links.select("b", "a"))
    placed = lambda c: F.struct(F.xxhash64(c).alias("place"), F.col(c).alias("id"))
    first = both.groupBy("a").agg(F.min(placed("b")).alias("first"))
    return first.select(F.col("a").alias("id"), F.least(placed("a"), "first")["id"].alias("head"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """For links (a, b) between long ids: id and component, the smallest id reachable.

    Every round merges each node into its head and keeps the links that still join two
    different nodes, so the graph shrinks quickly, stars in two rounds and long chains by a
    constant factor each. A round is one job: it writes the remaining links below ``folder``
    and counts them while writing. Nodes with very many links only ever meet tables with one
    row for each node, in joins that Spark can split. Null ids and links of a node with
    itself are ignored. Only ids whose component is another id are returned; joined to
    further links, they can be given again.
    """
    spark = links.sparkSession
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    rounds: list[DataFrame] = []
    while True:
        seen = Observation()
        counted = links.where("a != b").select(*pair).distinct().observe(seen, F.count("*").alias("links"))
        counted.write.parquet(f"{folder}/links{len(rounds)}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/links{len(rounds)}")
        if not seen.get["links"]:
            break
        rounds.append(links)
        found = heads(links)
        merged = links.join(found.toDF("a", "head_a"), "a").join(found.toDF("b", "head_b"), "b")
        links = merged.select(F.col("head_a").alias("a"), F.col("head_b").alias("b"))

    if not rounds:
        return links.toDF("id", "component")
    roots = heads(rounds[-1]).toDF("id", "root")
    for links in reversed(rounds[:-1]):
        later = roots.toDF("head", "root")
        roots = heads(links).join(later, "head", "left").select("id", F.coalesce("root", "head").alias("root"))
    roots.write.parquet(f"{folder}/roots")
    roots = spark.read.schema("id long, root long").parquet(f"{folder}/roots")
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    roots.join(least, "root").where("id != component").select("id", "component").write.parquet(f"{folder}/components")
    return spark.read.schema("id long, component long").parquet(f"{folder}/components")
