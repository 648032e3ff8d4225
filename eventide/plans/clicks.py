"""Website visits: per-site counts, extremes, distinct users and mean time per 10-second
arrival-time window, country enrichment through a broadcast lookup, and running distinct users.

Country and website are used exactly as stored ('us' and 'US ' are not 'US').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import rolling as R
from eventide.operators.joins import bounded_broadcast
from eventide.operators.windows import time_windows
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.keyed import KeyedTable, running_on
from eventide.streaming.runner import append_to_table, foreach_batch, parts_to_table

VISITS = "site_visits"


def site_counts(visits: DataFrame, size: str = "10 seconds", country: str | None = "US") -> DataFrame:
    """window_start, window_end, website, n: visits per site and arrival-time window."""
    kept = visits if country is None else visits.filter(F.col("country") == country)
    return time_windows(kept, "arrival_ts", size, keys=["website"],
                        aggs=[F.count(F.lit(1)).alias("n")])


def site_counts_stream(spark: SparkSession, folder: str, base: str, size: str, country: str) -> DataFrame:
    """``site_counts`` of the visits read as a stream."""
    parts = parts_to_table(read_stream(spark, folder, VISITS),
                           lambda visits: site_counts(visits, size, country), base)
    return parts.groupBy("window_start", "window_end", "website").agg(F.sum("n").alias("n"))


def clicks_per_site(spark: SparkSession, folder: str, size: str = "10 seconds", country: str = "US",
                    checkpoint: str | None = None) -> DataFrame:
    """Count visits from ``country`` per website in tumbling arrival-time windows, as a stream.
    Pass the same ``checkpoint`` folder to resume."""
    return site_counts_stream(spark, folder, checkpoint or job_folder(spark, "clicks_per_site"), size, country)


def window_extremes(counts: DataFrame) -> DataFrame:
    """Per window, kind 'max' (largest n) and 'min' (smallest n); ties to the smaller website.

    A second grouped aggregate over the per-site counts: the extremes are minima over
    (n, website) and (-n, website) structs, so no site list is gathered per window.
    """
    agg = counts.groupBy("window_start", "window_end").agg(
        F.min(F.struct((-F.col("n")).alias("k"), "website", "n")).alias("_max"),
        F.min(F.struct(F.col("n").alias("k"), "website", "n")).alias("_min"))
    return agg.select("window_start", "window_end", F.inline(F.array(
        F.struct(F.lit("max").alias("kind"), F.col("_max.website").alias("website"),
                 F.col("_max.n").alias("n")),
        F.struct(F.lit("min").alias("kind"), F.col("_min.website").alias("website"),
                 F.col("_min.n").alias("n")))))


def clicks_top_bottom_site(spark: SparkSession, folder: str, size: str = "10 seconds", country: str = "US",
                           checkpoint: str | None = None) -> DataFrame:
    """For each window, the most and the least visited site among visits from ``country``, from the
    counts of the visits read as a stream. Pass the same ``checkpoint`` folder to resume."""
    return window_extremes(site_counts_stream(
        spark, folder, checkpoint or job_folder(spark, "clicks_top_bottom_site"), size, country))


def distinct_users(visits: DataFrame, size: str = "10 seconds") -> DataFrame:
    """window_start, window_end, website, users: distinct exact user ids per window and site.

    Distinctness is established by grouping on (window, site, user) first, a shuffle on a
    high-cardinality key, so a hot site's users are counted by many tasks.
    """
    pairs = time_windows(visits, "arrival_ts", size, keys=["website", "user_id"],
                         aggs=[F.count(F.lit(1)).alias("_v")])
    return (pairs.groupBy("window_start", "window_end", "website")
            .agg(F.count(F.lit(1)).alias("users")))


def clicks_distinct_users(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Distinct users per website in each tumbling arrival-time window (all countries)."""
    return distinct_users(read_table(spark, folder, VISITS), size)


def mean_time(visits: DataFrame, size: str = "10 seconds", truncate: bool = False) -> DataFrame:
    """window_start, window_end, website, avg_time (mean of non-null time_spent), n (rows).

    With ``truncate`` the mean is the integer quotient of the sum by the count (as a double).
    """
    avg = (F.expr("sum(time_spent) div count(time_spent)").cast("double") if truncate
           else F.avg("time_spent"))
    return time_windows(visits, "arrival_ts", size, keys=["website"], aggs=[
        avg.alias("avg_time"), F.count(F.lit(1)).alias("n")])


def clicks_avg_time(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """Mean time spent per website in each tumbling arrival-time window (all countries)."""
    return mean_time(read_table(spark, folder, VISITS), size)


def approx_users(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """website, users_estimate: HyperLogLog++ estimate of distinct users per site.

    The sketch is fixed-size per site and merges partially before the shuffle; ``rsd`` is its
    relative standard deviation (0.01 keeps estimates well inside 5%).
    """
    return visits.groupBy("website").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def clicks_distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per website over all visits."""
    return approx_users(read_table(spark, folder, VISITS))


def enrich_country(visits: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach the country record to each visit whose country equals a country_id exactly."""
    small = bounded_broadcast(countries)
    joined = visits.join(small, visits["country"] == small["country_id"], "inner")
    return joined.select("seq", "user_id", "website", "country", "country_name", "calling_code",
                         "currency")


def broadcast_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Visits read as a stream, joined to the broadcast country lookup; unmatched visits drop."""
    base = job_folder(spark, "broadcast_enrich")
    countries = read_table(spark, folder, "country_codes")
    stream = read_stream(spark, folder, VISITS)
    append_to_table(enrich_country(stream, countries), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def running_distinct_rows(visits: DataFrame, bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, website, users: distinct users of the site among its rows up to this one.

    A visit raises the count only if it is the user's first on that site (smallest seq of the
    (site, user) pair); the count is then a running sum of those first sightings.
    """
    firsts = visits.groupBy("website", "user_id").agg(F.min("seq").alias("_first"))
    flagged = (visits.join(firsts, ["website", "user_id"], "left")
               .withColumn("_new", (F.col("seq") == F.col("_first")).cast("int")))
    rows = R.running(flagged.select("seq", "website", "_new"), ["website"], "seq",
                     {"users": R.rsum("_new")}, bucket_rows, stats_from=visits.select("seq"))
    return rows.select("seq", "website", F.col("users").cast("long"))


def running_distinct_stream(spark: SparkSession, folder: str, state: str | None = None,
                            bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """running_distinct over visits read as a stream; rerun with the same ``state`` to resume.

    The exact user set of every site is kept without expiry as (site, user) pairs in hash buckets,
    of which a micro-batch opens those that its own pairs fall into. A hot site's users are spread
    over all of them.
    """
    base = state or job_folder(spark, "running_distinct")
    pair = ["website", "user_id"]
    sightings = KeyedTable(spark, f"{base}/sightings", pair, "website string, user_id string, first_seq long")
    users = KeyedTable(spark, f"{base}/site_users", ["website"], "website string, users long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", *pair)
        found = rows.groupBy(*pair).agg(F.min("seq").alias("first_seq"))
        known = [F.col(f"_found.{c}").eqNullSafe(F.col(f"_known.{c}")) for c in pair]
        new = found.alias("_found").join(sightings.before(batch_id, found).alias("_known"), known,
                                         "left_anti").persist()
        sightings.write(batch_id, new)
        marked = (rows.join(new.select("first_seq"), F.col("seq") == F.col("first_seq"), "left")
                  .select("seq", "website", F.col("first_seq").isNotNull().cast("long").alias("_new")))
        counted = running_on(users, batch_id, marked, "seq", {"users": R.rsum("_new")}, bucket_rows)
        (counted.select("seq", "website", "users").write.mode("overwrite")
         .parquet(f"{base}/out/batch_id={batch_id}"))
        new.unpersist()

    foreach_batch(read_stream(spark, folder, VISITS), each_batch, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("seq", "website", "users")


def running_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per website, the exact number of distinct users so far after every visit, as a stream."""
    return running_distinct_stream(spark, folder)


# ---------------------------------------------------------------- moves between sites

def site_moves(visits: DataFrame, bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """from_site, to_site, n, users, share: how often a user's next visit leads from one site to
    another (or the same), by how many users, and the share of all moves from that site.

    Visits follow each other by arrival, then seq. The visit before is the running maximum of
    (arrival, seq, site), so a very active user is split by time.
    """
    rows = visits.select(F.unix_micros("arrival_ts").alias("_at"), "seq", "user_id", "website")
    last = R.running(rows, ["user_id"], "_at", {"_last": R.rmax(F.struct("_at", "seq", "website"))},
                     bucket_rows, before=True, ties="seq")
    by_user = (last.filter("_last is not null")
               .groupBy(F.col("_last.website").alias("from_site"), F.col("website").alias("to_site"), "user_id")
               .agg(F.count("*").alias("n")))
    moves = by_user.groupBy("from_site", "to_site").agg(F.sum("n").alias("n"), F.count("*").alias("users"))
    return moves.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_site")))


def visit_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors move between websites."""
    return site_moves(read_table(spark, folder, VISITS))


VISIT_FLOW_SQL = """
WITH m AS (SELECT user_id, website AS from_site,
                  LEAD(website) OVER w AS to_site, LEAD(seq) OVER w AS following
           FROM site_visits WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, seq))
SELECT from_site, to_site, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY from_site)::DOUBLE AS share
FROM m WHERE following IS NOT NULL GROUP BY from_site, to_site
"""


def _tumble_sql(size_s: int) -> str:
    return f"(floor(epoch_us(arrival_ts) / {size_s * 1000000}) * {size_s})::BIGINT"


CLICKS_PER_SITE_SQL = f"""
SELECT to_timestamp({_tumble_sql(10)}) AS window_start, to_timestamp({_tumble_sql(10)} + 10) AS window_end,
       website, COUNT(*) AS n
FROM site_visits WHERE country = 'US' GROUP BY ALL
"""

CLICKS_TOP_BOTTOM_SITE_SQL = f"""
WITH c AS ({CLICKS_PER_SITE_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY n DESC, website) AS rmax,
                ROW_NUMBER() OVER (PARTITION BY window_start ORDER BY n ASC, website) AS rmin FROM c)
SELECT window_start, window_end, 'max' AS kind, website, n FROM r WHERE rmax = 1
UNION ALL
SELECT window_start, window_end, 'min' AS kind, website, n FROM r WHERE rmin = 1
"""

CLICKS_DISTINCT_USERS_SQL = f"""
SELECT to_timestamp({_tumble_sql(10)}) AS window_start, to_timestamp({_tumble_sql(10)} + 10) AS window_end,
       website, COUNT(DISTINCT user_id) AS users
FROM site_visits GROUP BY ALL
"""

CLICKS_AVG_TIME_SQL = f"""
SELECT to_timestamp({_tumble_sql(10)}) AS window_start, to_timestamp({_tumble_sql(10)} + 10) AS window_end,
       website, AVG(time_spent)::DOUBLE AS avg_time, COUNT(*) AS n
FROM site_visits GROUP BY ALL
"""

BROADCAST_ENRICH_SQL = """
SELECT v.seq, v.user_id, v.website, v.country, c.country_name, c.calling_code, c.currency
FROM site_visits v JOIN country_codes c ON v.country = c.country_id
"""

RUNNING_DISTINCT_SQL = """
WITH f AS (SELECT *, CASE WHEN seq = MIN(seq) OVER (PARTITION BY website, user_id) THEN 1 ELSE 0 END AS new
           FROM site_visits)
SELECT seq, website, CAST(SUM(new) OVER (PARTITION BY website ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS users
FROM f
"""

EXACT_USERS_PER_SITE_SQL = """
SELECT website, COUNT(DISTINCT user_id)::DOUBLE AS users_estimate FROM site_visits GROUP BY website
"""


# ---------------------------------------------------------------- returning visitors

def retention(visits: DataFrame) -> DataFrame:
    """first_day, day_no, users, share: of the visitors first seen on a day, how many visit again that
    many days later."""
    days = visits.select("user_id", F.to_date("arrival_ts").alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    back = (first.groupBy("first_day", F.date_diff("day", "first_day").alias("day_no"))
            .agg(F.count("*").alias("users")))
    return back.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("first_day")))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new visitors come back, and after how many days."""
    return retention(read_table(spark, folder, VISITS))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM site_visits),
f AS (SELECT user_id, MIN(day) AS first_day FROM d GROUP BY user_id),
g AS (SELECT first_day, COUNT(*) AS size FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, COUNT(*) AS users, COUNT(*) / MAX(size)::DOUBLE AS share
FROM d JOIN f USING (user_id) JOIN g USING (first_day) GROUP BY ALL
"""
