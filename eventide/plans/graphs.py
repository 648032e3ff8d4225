"""The customer-card graph: customers and cards linked both ways by the transactions that use
them, with shortest-path distances and friends of friends from a source customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import graph as G
from eventide.sources.tables import read_table

TXNS = "card_txns"
DEFAULT_SOURCE = "id_0731qzk"


def customer_card_edges(txns: DataFrame) -> DataFrame:
    """src, dst, weight: both directions of every distinct (customer_id, card) pair, weight 1.0."""
    return G.edges_from_pairs(txns.select("customer_id", "card"), "customer_id", "card", 1.0)


def graph_from_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The directed customer-card graph with unit weights, one row per edge."""
    return customer_card_edges(read_table(spark, folder, TXNS))


def shortest_paths(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE,
                       max_rounds: int = 10) -> DataFrame:
    """Distances from ``source`` to every vertex over paths of at most ``max_rounds`` edges."""
    edges = customer_card_edges(read_table(spark, folder, TXNS))
    return G.shortest_paths(edges, source, max_rounds)


def friends_of_friends(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Vertices at distance exactly two from ``source`` (two rounds decide every distance <= 2)."""
    edges = customer_card_edges(read_table(spark, folder, TXNS))
    return G.at_distance(G.shortest_paths(edges, source, max_rounds=2), 2.0)


GRAPH_FROM_EDGES_SQL = """
WITH p AS (SELECT DISTINCT customer_id, card FROM card_txns WHERE customer_id IS NOT NULL AND card IS NOT NULL)
SELECT DISTINCT src, dst, 1.0::DOUBLE AS weight FROM (
  SELECT customer_id AS src, card AS dst FROM p UNION ALL SELECT card, customer_id FROM p)
"""

# Breadth-first distances (unit weights) by a recursive query over the same edges.
SHORTEST_PATHS_SQL = f"""
WITH RECURSIVE e AS ({GRAPH_FROM_EDGES_SQL}),
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e),
bfs(vertex, d) USING KEY (vertex) AS (
  SELECT 'id_0731qzk', 0
  UNION
  SELECT e.dst, MIN(b.d) + 1 FROM bfs b JOIN e ON e.src = b.vertex
  LEFT JOIN recurring.bfs old ON old.vertex = e.dst
  WHERE b.d < 10 AND old.vertex IS NULL
  GROUP BY e.dst)
SELECT v.vertex, CAST(b.d AS DOUBLE) AS distance FROM v LEFT JOIN bfs b USING (vertex)
"""

FRIENDS_OF_FRIENDS_SQL = f"""
WITH e AS ({GRAPH_FROM_EDGES_SQL}),
d1 AS (SELECT DISTINCT dst AS vertex FROM e WHERE src = 'id_0731qzk'),
d2 AS (SELECT DISTINCT e.dst AS vertex FROM e JOIN d1 ON e.src = d1.vertex)
SELECT vertex FROM d2 WHERE vertex <> 'id_0731qzk' AND vertex NOT IN (SELECT vertex FROM d1)
"""
