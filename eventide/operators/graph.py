"""Graphs as edge tables: single-source shortest paths by frontier rounds, and connected components.

A graph is an edge DataFrame ``(src, dst, weight)``; its vertices are all edge endpoints.
Shortest paths run Bellman-Ford style rounds: the frontier (vertices whose distance improved in
the last round) is joined to the edges, candidates are reduced per target with a grouped
``min`` (partial aggregation first, so a hub vertex never gathers all its candidates in one
task), and only real improvements form the next frontier. The edges are bucketed by source once, so
no round shuffles them. Each round's distance table is checkpointed, which cuts the lineage so round k
does not recompute rounds 1..k-1.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import job_folder, stored


def edges_from_pairs(pairs: DataFrame, a: str, b: str, weight: float = 1.0) -> DataFrame:
    """Both directed edges for every distinct non-NULL pair (a, b), each once, with ``weight``."""
    distinct = pairs.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    both = distinct.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))).alias("e"))
    return both.select("e.src", "e.dst").distinct().withColumn("weight", F.lit(float(weight)))


def vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint of ``edges`` once, as column ``vertex``."""
    return (edges.select(F.col("src").alias("vertex"))
            .union(edges.select(F.col("dst").alias("vertex"))).distinct())


def bucketed(edges: DataFrame, bucket_edges: int = 2_000_000) -> DataFrame:
    """``edges`` stored in buckets by ``src``, which joins on ``src`` read as they lie."""
    spark = edges.sparkSession
    rows = stored(edges, "edges")
    buckets = max(8, math.ceil(rows.count() / bucket_edges))
    name = f"edges_{uuid.uuid4().hex}"
    (rows.repartition(buckets, "src").write.bucketBy(buckets, "src").sortBy("src")
     .option("path", job_folder(spark, "bucketed-edges")).saveAsTable(name))
    return spark.table(name)


def shortest_paths(edges: DataFrame, source: str, max_rounds: int = 10) -> DataFrame:
    """Least total weight from ``source`` to every vertex over paths of at most ``max_rounds`` edges.

    Output: one row per vertex, ``vertex`` and ``distance`` (NULL when unreachable within the cap,
    0.0 for the source if it is a vertex). Weights must be non-negative.
    """
    spark = edges.sparkSession
    e = bucketed(edges.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    dist = spark.createDataFrame([(source, 0.0, True)],
                                 "vertex string, distance double, improved boolean")
    for _ in range(max_rounds):
        frontier = dist.filter("improved")
        if frontier.isEmpty():
            break
        cand = (frontier.join(e, frontier["vertex"] == e["src"])
                .groupBy(e["dst"].alias("vertex"))
                .agg(F.min(F.col("distance") + F.col("weight")).alias("cand")))
        better = F.col("cand").isNotNull() & (
            F.col("distance").isNull() | (F.col("cand") < F.col("distance")))
        # One checkpoint per round: the new distances with a flag for the next frontier.
        dist = (dist.select("vertex", "distance").join(cand, "vertex", "full")
                .select("vertex", F.when(better, F.col("cand")).otherwise(F.col("distance"))
                        .alias("distance"), better.alias("improved"))).checkpoint()
    return vertices(e).join(dist.select("vertex", "distance"), "vertex", "left").select(
        "vertex", "distance")


def at_distance(distances: DataFrame, d: float) -> DataFrame:
    """Vertices whose distance is exactly ``d``."""
    return distances.filter(F.col("distance") == F.lit(float(d))).select("vertex")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then its
    smaller ones, to the smallest node it sees. Groups shrink to stars in a few rounds whatever
    their diameter. The minimum is a grouped aggregate that is joined back, so a node with a large
    part of all links is pre-aggregated and its join can be split.
    """
    stars = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("node"),
                                                 F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("low", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = (both.join(least, "node").filter("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        tied = larger.join(least, "node")
        stars = stored(tied.select(F.col("low").alias("node"), F.col("least").alias("low"))
                       .union(least.toDF("node", "low")).filter("node <> low").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.union(stars.select("low", "low").distinct()).toDF("node", "component")
