"""eventide: keyed, windowed and stateful event analytics on Spark SQL and Structured Streaming.

Operators are plain functions from DataFrames to DataFrames (``eventide.operators``), built on
column expressions (``eventide.functions``), fed by table and stream readers (``eventide.sources``),
and composed into jobs over event feeds (``eventide.plans``). ``eventide.streaming`` holds the
micro-batch runners and state tables used where a job runs as a stream.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
