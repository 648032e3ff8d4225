"""Cab trips: passenger totals and averages over ongoing trips, and the passenger-count seeds
stepped up to 10 by bounded iteration.

A trip counts when ``ongoing`` is 'yes' in any case, the grouping field is not the text null
(bare or quoted), and ``passengers`` is a plain unsigned integer. Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import digits_to_long, is_null_text
from eventide.operators import iterate as loop
from eventide.operators.aggregates import top_row
from eventide.sources.tables import read_table

TRIPS = "cab_trips"


def ongoing_trips(trips: DataFrame, field: str) -> DataFrame:
    """``field`` and integer ``passengers`` of the counted trips."""
    return (trips.filter((F.lower(F.col("ongoing")) == "yes") & ~is_null_text(F.col(field)))
            .select(field, digits_to_long(F.col("passengers")).alias("passengers"))
            .filter(F.col("passengers").isNotNull()))


def passengers_per_trip(trips: DataFrame, field: str) -> DataFrame:
    """field, avg_passengers, trips: passengers per counted trip for each exact value."""
    return ongoing_trips(trips, field).groupBy(field).agg(
        (F.sum("passengers") / F.count(F.lit(1))).cast("double").alias("avg_passengers"),
        F.count(F.lit(1)).alias("trips"))


def top_destination(trips: DataFrame) -> DataFrame:
    """The destination with the largest passenger total (ties to the smaller name).

    A grouped sum (partial aggregation) and then a top-1, which Spark runs as a per-partition
    top-1 merged once, never a full sort.
    """
    totals = ongoing_trips(trips, "destination").groupBy("destination").agg(
        F.sum("passengers").cast("long").alias("passengers"))
    return top_row(totals, "passengers", "destination")


def cab_popular_destination(spark: SparkSession, folder: str) -> DataFrame:
    """The destination with the largest passenger total among ongoing trips."""
    return top_destination(read_table(spark, folder, TRIPS))


def cab_avg_by_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Average passengers per ongoing trip for each pickup place."""
    return passengers_per_trip(read_table(spark, folder, TRIPS), "pickup")


def cab_avg_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Average passengers per ongoing trip for each driver."""
    return passengers_per_trip(read_table(spark, folder, TRIPS), "driver")


def passenger_seeds(trips: DataFrame) -> DataFrame:
    """Distinct whole numbers (after trimming blanks) found in ``passengers``, as ``seed``."""
    return (trips.select(digits_to_long(F.trim(F.col("passengers"))).alias("seed"))
            .filter(F.col("seed").isNotNull()).distinct())


def step_to_target(seeds: DataFrame, target: int = 10, max_rounds: int = 100) -> DataFrame:
    """seed, value, steps: each seed raised by one per round until it equals ``target``.

    Raises ``RoundCapExceeded`` when a seed cannot reach the target within ``max_rounds``.
    """
    start = seeds.select("seed", F.col("seed").alias("value"), F.lit(0).cast("long").alias("steps"))
    return loop.iterate_until(
        start, lambda: F.col("value") == target,
        lambda rows: rows.select("seed", (F.col("value") + 1).alias("value"),
                                 (F.col("steps") + 1).alias("steps")),
        max_rounds)


def iterate_until(spark: SparkSession, folder: str, target: int = 10,
                      max_rounds: int = 100) -> DataFrame:
    """Step each passenger-count seed up by one until it reaches 10, counting the steps."""
    return step_to_target(passenger_seeds(read_table(spark, folder, TRIPS)), target, max_rounds)


_COUNTED = """
SELECT {field}, CAST(passengers AS BIGINT) AS passengers FROM cab_trips
WHERE lower(ongoing) = 'yes' AND {field} NOT IN ('null', '''null''')
  AND regexp_full_match(passengers, '[0-9]+')
"""

CAB_POPULAR_DESTINATION_SQL = f"""
SELECT destination, CAST(SUM(passengers) AS BIGINT) AS passengers
FROM ({_COUNTED.format(field='destination')}) GROUP BY destination
ORDER BY passengers DESC, destination LIMIT 1
"""

CAB_AVG_BY_PICKUP_SQL = f"""
SELECT pickup, SUM(passengers)::DOUBLE / COUNT(*) AS avg_passengers, COUNT(*) AS trips
FROM ({_COUNTED.format(field='pickup')}) GROUP BY pickup
"""

CAB_AVG_BY_DRIVER_SQL = f"""
SELECT driver, SUM(passengers)::DOUBLE / COUNT(*) AS avg_passengers, COUNT(*) AS trips
FROM ({_COUNTED.format(field='driver')}) GROUP BY driver
"""

ITERATE_UNTIL_SQL = """
SELECT DISTINCT CAST(trim(passengers) AS BIGINT) AS seed, CAST(10 AS BIGINT) AS value,
       CAST(10 - CAST(trim(passengers) AS BIGINT) AS BIGINT) AS steps
FROM cab_trips WHERE regexp_full_match(trim(passengers), '[0-9]+')
"""
