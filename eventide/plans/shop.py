"""Shop sales: rolling aggregates per month, count triggers, the category report, routed
outputs, and windows over arrival time.

Rows arrive in ``seq`` order; "after every sale" means after every row in ``seq`` order within
the key. Month and category are used exactly as stored.
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import rolling as R
from eventide.operators.windows import session_windows, time_windows
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.keyed import KeyedTable, running_on
from eventide.streaming.runner import await_done, foreach_batch, parts_to_table
from eventide.streaming.sessions import SessionTable

SALES = "shop_profits"


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


# ---------------------------------------------------------------- rolling aggregates per month

def running_sum_rows(df: DataFrame, key: str = "month",
                     bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, key, profit_sum so far, category and product of the key's first row."""
    return _with_first_row(df, key, "profit_sum", R.rsum(F.col("profit").cast("long")), bucket_rows)


def _with_first_row(df: DataFrame, key: str, name: str, agg: R.Agg, bucket_rows: int) -> DataFrame:
    # The smallest (seq, category, product) so far is the key's first row, found in the same scan.
    rows = R.running(df.select("seq", key, "profit", "category", "product"), [key], "seq",
                     {name: agg, "_first": R.rmin(F.struct("seq", "category", "product"))}, bucket_rows)
    return rows.select("seq", key, name, "_first.category", "_first.product")


def running_extreme_rows(df: DataFrame, kind: str, key: str = "month",
                         bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, key, profit_min or profit_max so far, category and product of the key's first row."""
    name = f"profit_{kind}"
    agg = R.rmin("profit") if kind == "min" else R.rmax("profit")
    return _with_first_row(df, key, name, agg, bucket_rows)


def running_holder_rows(df: DataFrame, kind: str, key: str = "month",
                        bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, key and the whole earlier-or-current row holding the smallest/largest profit.

    The holder is a struct compared field by field: profit first, then seq (the earliest wins a
    tie, so for the maximum the seq is negated). Rows with NULL profit never hold.
    """
    tie = F.col("seq") if kind == "min" else -F.col("seq")
    holder = F.when(F.col("profit").isNotNull(), F.struct(
        F.col("profit").alias("p"), tie.alias("t"), F.col("seq").alias("holder_seq"),
        "sale_date", "category", "product", "profit"))
    agg = R.rmin(holder) if kind == "min" else R.rmax(holder)
    rows = R.running(df.select("seq", key, "profit", "sale_date", "category", "product"),
                     [key], "seq", {"_h": agg}, bucket_rows)
    return rows.select("seq", key, "_h.holder_seq", "_h.sale_date", "_h.category",
                       "_h.product", "_h.profit")


def record_rows(df: DataFrame, key: str = "month", bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every row whose profit is above (kind max) or below (kind min) all earlier ones of its key,
    with the seq and profit of the record it beats. A tie is no record, a key's first row is both."""
    rows = df.filter("profit is not null").select("seq", key, "category", "product", "profit")
    prior = R.running(rows, [key], "seq", {
        "_max": R.rmax(F.struct("profit", (-F.col("seq")).alias("order"))),
        "_min": R.rmin(F.struct("profit", F.col("seq").alias("order")))}, bucket_rows, before=True)
    kinds = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.abs(f"_{kind}.order").alias("prior_seq"),
                                         F.col(f"_{kind}.profit").alias("prior_profit"))
                                for kind in ("max", "min")))).alias("_k")
    beats = F.when(F.col("kind") == "max", F.col("profit") > F.col("prior_profit")).otherwise(
        F.col("profit") < F.col("prior_profit"))
    return (prior.select(*rows.columns, kinds).select(*rows.columns, "_k.*")
            .filter(F.col("prior_seq").isNull() | beats)
            .select("seq", key, "kind", "category", "product", "profit", "prior_seq", "prior_profit"))


def profit_records(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Sales that set a month's new highest or lowest profit, announced as sales stream in.

    The records announced so far are the only state: each micro-batch is judged together with the
    standing records. Files must land in seq order. Pass the same ``checkpoint`` folder to resume.
    """
    base = checkpoint or job_folder(spark, "profit_records")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sales = batch.select("seq", "month", "category", "product", "profit")
        if batch_id:
            earlier = spark.read.parquet(f"{base}/records").filter(F.col("batch_id") < batch_id)
            row = F.struct("seq", "month", "category", "product", "profit")
            standing = (earlier.groupBy("month", "kind").agg(F.max_by(row, "seq").alias("r"))
                        .select("r.*").distinct())
            found = record_rows(sales.union(standing)).join(standing, "seq", "left_anti")
        else:
            found = record_rows(sales)
        found.write.mode("overwrite").parquet(f"{base}/records/batch_id={batch_id}")

    foreach_batch(read_stream(spark, folder, SALES), each_batch, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/records").drop("batch_id")


PROFIT_RECORDS_SQL = """
WITH s AS (SELECT seq, month, category, product, profit FROM shop_profits WHERE profit IS NOT NULL),
p AS (SELECT *, MAX(profit) OVER w AS hi, MIN(profit) OVER w AS lo FROM s
      WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, 'max' AS kind, hi AS prior_profit FROM p WHERE hi IS NULL OR profit > hi
      UNION ALL SELECT *, 'min', lo FROM p WHERE lo IS NULL OR profit < lo)
SELECT k.seq, k.month, kind, k.category, k.product, k.profit,
       (SELECT MIN(s.seq) FROM s WHERE s.month = k.month AND s.profit = k.prior_profit) AS prior_seq, prior_profit
FROM k
"""


def running_avg_rows(df: DataFrame, key: str = "month",
                     bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, key, profit_avg: mean of non-null profits so far (sum and count carried separately)."""
    rows = R.running(df.select("seq", key, "profit"), [key], "seq",
                     {"_s": R.rsum(F.col("profit").cast("long")), "_c": R.rcount("profit")},
                     bucket_rows)
    return rows.select("seq", key, F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))
                       .cast("double").alias("profit_avg"))


def running_count_rows(df: DataFrame, keys: tuple[str, ...] = ("month", "category"),
                       bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, keys, n: rows of the key so far."""
    rows = R.running(df.select("seq", *keys), list(keys), "seq", {"n": R.rcount()}, bucket_rows)
    return rows.select("seq", *keys, "n")


def count_trigger_rows(df: DataFrame, every: int = 5, key: str = "month",
                       bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """One row at every ``every``-th row of a key: running profit total and count, never reset."""
    rows = R.running(df.select("seq", key, "profit"), [key], "seq",
                     {"row_number": R.rcount(), "profit_sum": R.rsum(F.col("profit").cast("long"))},
                     bucket_rows)
    return fired_rows(rows, every, key)


def fired_rows(rows: DataFrame, every: int, key: str = "month") -> DataFrame:
    return (rows.filter(F.col("row_number") % every == 0)
            .select(key, F.col("row_number").cast("long"), "seq", "profit_sum",
                    F.col("row_number").cast("long").alias("n")))


def count_trigger_stream(spark: SparkSession, folder: str, every: int = 5, checkpoint: str | None = None,
                         bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """count_trigger over the sales read as a stream in seq order.

    A month's row count and profit so far are all that passes from one micro-batch to the next.
    Pass the same ``checkpoint`` folder to resume.
    """
    base = checkpoint or job_folder(spark, "count_trigger")
    state = KeyedTable(spark, f"{base}/totals", ["month"], "month string, row_number long, profit_sum long")
    aggs = {"row_number": R.rcount(), "profit_sum": R.rsum(F.col("profit").cast("long"))}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = running_on(state, batch_id, batch.select("seq", "month", "profit"), "seq", aggs, bucket_rows)
        (fired_rows(rows, every).write.mode("overwrite").parquet(f"{base}/fired/batch_id={batch_id}"))

    foreach_batch(read_stream(spark, folder, SALES), each_batch, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/fired").drop("batch_id")


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the running profit total after every sale."""
    return running_sum_rows(_sales(spark, folder))


def running_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the running minimum profit after every sale."""
    return running_extreme_rows(_sales(spark, folder), "min")


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the running maximum profit after every sale."""
    return running_extreme_rows(_sales(spark, folder), "max")


def running_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, after every sale, the row holding the smallest profit so far."""
    return running_holder_rows(_sales(spark, folder), "min")


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, after every sale, the row holding the largest profit so far."""
    return running_holder_rows(_sales(spark, folder), "max")


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the running average profit after every sale."""
    return running_avg_rows(_sales(spark, folder))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and category, the running count of sales."""
    return running_count_rows(_sales(spark, folder))


def count_trigger(spark: SparkSession, folder: str, every: int = 5) -> DataFrame:
    """Per month, the running profit total and count at every fifth sale, as a stream."""
    return count_trigger_stream(spark, folder, every)


RUNNING_SUM_SQL = """
SELECT seq, month,
       CAST(SUM(profit) OVER w AS BIGINT) AS profit_sum,
       FIRST_VALUE(category) OVER w AS category,
       FIRST_VALUE(product) OVER w AS product
FROM shop_profits
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MIN_SQL = """
SELECT seq, month, MIN(profit) OVER w AS profit_min,
       FIRST_VALUE(category) OVER w AS category, FIRST_VALUE(product) OVER w AS product
FROM shop_profits
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_SQL = RUNNING_MIN_SQL.replace("MIN(profit)", "MAX(profit)").replace(
    "profit_min", "profit_max")

RUNNING_MIN_BY_SQL = """
WITH h AS (
  SELECT seq, month,
         MIN(CASE WHEN profit IS NOT NULL THEN {'p': profit, 't': seq, 'holder_seq': seq,
             'sale_date': sale_date, 'category': category, 'product': product} END) OVER w AS h
  FROM shop_profits
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, month, h.holder_seq AS holder_seq, h.sale_date AS sale_date, h.category AS category,
       h.product AS product, h.p AS profit
FROM h
"""

RUNNING_MAX_BY_SQL = (RUNNING_MIN_BY_SQL.replace("MIN(CASE", "MAX(CASE")
                      .replace("'t': seq", "'t': -seq"))

RUNNING_AVG_SQL = """
SELECT seq, month, CAST(AVG(profit) OVER w AS DOUBLE) AS profit_avg
FROM shop_profits
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_COUNT_SQL = """
SELECT seq, month, category, COUNT(*) OVER w AS n
FROM shop_profits
WINDOW w AS (PARTITION BY month, category ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNT_TRIGGER_SQL = """
WITH r AS (
  SELECT month, seq, ROW_NUMBER() OVER w AS row_number, CAST(SUM(profit) OVER w AS BIGINT) AS profit_sum
  FROM shop_profits
  WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT month, CAST(row_number AS BIGINT) AS row_number, seq, profit_sum, CAST(row_number AS BIGINT) AS n
FROM r WHERE row_number % 5 = 0
"""


# ---------------------------------------------------------------- the category report

REPORT_VIEW = "sales"

# The category report as SQL text over the registered sales table.
CATEGORY_REPORT_SQL = """
SELECT month, SUM(profit) AS total_profit
FROM {view}
WHERE category = '{category}'
GROUP BY month
ORDER BY total_profit ASC NULLS FIRST, month ASC
"""


def category_report(df: DataFrame, category: str = "Category5") -> DataFrame:
    """Total profit per month for one category, smallest total first (ties by month)."""
    return (df.filter(F.col("category") == category).groupBy("month")
            .agg(F.sum(F.col("profit").cast("long")).alias("total_profit"))
            .orderBy(F.col("total_profit").asc_nulls_first(), F.col("month").asc()))


def table_api_query(spark: SparkSession, folder: str, category: str = "Category5") -> DataFrame:
    """The monthly profit report for a category as a DataFrame query over the declared schema."""
    return category_report(_sales(spark, folder), category)


def sql_query(spark: SparkSession, folder: str, category: str = "Category5",
              view: str = REPORT_VIEW) -> DataFrame:
    """The same report as SQL text over the sales table registered under ``view``."""
    _sales(spark, folder).createOrReplaceTempView(view)
    text = CATEGORY_REPORT_SQL.format(view=view, category=category.replace("'", "''"))
    return spark.sql(text).select("month", F.col("total_profit").cast("long"))


CATEGORY_REPORT_DUCKDB_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS total_profit
FROM shop_profits WHERE category = 'Category5'
GROUP BY month ORDER BY total_profit ASC NULLS FIRST, month
"""


# ---------------------------------------------------------------- routed outputs

def routed_profits(df: DataFrame) -> DataFrame:
    """Every non-null profit once to 'main' and once to 'even' or 'odd' as 'sideout-<value>'."""
    text = F.col("profit").cast("string")
    side = F.when(F.col("profit") % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    return (df.filter(F.col("profit").isNotNull())
            .select("seq", F.inline(F.array(
                F.struct(F.lit("main").alias("route"), text.alias("payload")),
                F.struct(side.alias("route"), F.concat(F.lit("sideout-"), text).alias("payload"))))))


def split_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Route profits to main, even and odd outputs, each written to its own folder.

    The source is scanned once; the route column becomes the folder (``route=main`` ...).
    """
    out = job_folder(spark, "split_outputs")
    routed_profits(_sales(spark, folder)).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "route", "payload")


SPLIT_OUTPUTS_SQL = """
SELECT seq, 'main' AS route, CAST(profit AS VARCHAR) AS payload FROM shop_profits WHERE profit IS NOT NULL
UNION ALL
SELECT seq, CASE WHEN profit % 2 = 0 THEN 'even' ELSE 'odd' END, 'sideout-' || CAST(profit AS VARCHAR)
FROM shop_profits WHERE profit IS NOT NULL
"""


# ---------------------------------------------------------------- windows over arrival time

def _profit_parts(df: DataFrame, size: str, slide: str | None, key: str = "month") -> DataFrame:
    return time_windows(df, "arrival_ts", size, slide, [key], [
        F.sum(F.col("profit").cast("long")).alias("profit_sum"), F.count(F.lit(1)).alias("n"),
        F.count("profit").alias("profits")])


def profit_windows(spark: SparkSession, folder: str, base: str, size: str, slide: str | None = None,
                   key: str = "month") -> DataFrame:
    """Per key and arrival-time window of the sales read as a stream: profit_sum, n (rows) and
    profit_avg (of non-null)."""
    parts = parts_to_table(read_stream(spark, folder, SALES), lambda sales: _profit_parts(sales, size, slide, key),
                           base)
    whole = parts.groupBy(key, "window_start", "window_end").agg(
        *(F.sum(c).alias(c) for c in ("profit_sum", "n", "profits")))
    return whole.select(key, "window_start", "window_end", "profit_sum", "n", _mean())


def _mean() -> Column:
    return F.when(F.col("profits") > 0, F.col("profit_sum") / F.col("profits")).cast("double").alias("profit_avg")


def tumbling_processing(spark: SparkSession, folder: str, size: str = "2 seconds",
                        checkpoint: str | None = None) -> DataFrame:
    """Per month, total and average profit in tumbling arrival-time windows, as a stream. Pass the
    same ``checkpoint`` folder to resume."""
    return profit_windows(spark, folder, checkpoint or job_folder(spark, "tumbling_processing"), size)


def sliding_processing(spark: SparkSession, folder: str, size: str = "2 seconds", slide: str = "1 second",
                       checkpoint: str | None = None) -> DataFrame:
    """Per month, total and average profit in sliding arrival-time windows, as a stream. Pass the
    same ``checkpoint`` folder to resume."""
    return profit_windows(spark, folder, checkpoint or job_folder(spark, "sliding_processing"), size, slide)


def _session_values() -> dict[str, dict[str, Column]]:
    return {"sums": {"profit_sum": F.col("profit").cast("long")},
            "counts": {"n": F.lit(1), "profits": F.col("profit")}}


def profit_sessions(df: DataFrame, gap_seconds: float = 1.0, key: str = "month") -> DataFrame:
    """Per key and arrival-time session (gap ``gap_seconds``): profit_sum, n, profit_avg."""
    return _with_mean(session_windows(df, [key], "arrival_ts", gap_seconds, **_session_values()), key)


def _with_mean(sessions: DataFrame, key: str = "month") -> DataFrame:
    return sessions.select(key, F.col("session_start").alias("window_start"),
                           F.col("session_end").alias("window_end"), "profit_sum", "n",
                           _mean())


def session_processing(spark: SparkSession, folder: str, gap_seconds: float = 1.0,
                       checkpoint: str | None = None, stop_when_idle: bool = True) -> DataFrame:
    """Per month, total and average profit over arrival-time sessions, closed by the clock.

    A clock that ticks once a second runs beside the sales, so that there are micro-batches also
    while no sale arrives. One without sales means that all that has landed is read, and closes the
    sessions whose gap has passed. Sales close earlier sessions as well. With ``stop_when_idle`` the
    stream ends once no session is open; otherwise it runs on and the closed sessions so far grow.
    Pass the same ``checkpoint`` folder to resume.
    """
    base = checkpoint or job_folder(spark, "session_processing")
    sessions = SessionTable(spark, f"{base}/sessions", ["month"], "arrival_ts", gap_seconds,
                            **_session_values())
    idle = Event()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sales, clock = batch.agg(F.count(F.when(~F.col("tick"), 1)),
                                 F.max(F.when(F.col("tick"), F.unix_micros("arrival_ts")))).first()
        if sales:
            sessions.add(batch_id, batch.filter(~F.col("tick")))
        elif clock and sessions.close_until(batch_id, clock):
            idle.set()

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    both = (read_stream(spark, folder, SALES).select("month", "arrival_ts", "profit", F.lit(False).alias("tick"))
            .unionByName(ticks.select(F.col("timestamp").alias("arrival_ts"), F.lit(True).alias("tick")),
                         allowMissingColumns=True))
    query = (both.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(processingTime="1 second").start())
    while stop_when_idle and query.isActive and not idle.wait(0.2):
        pass
    if stop_when_idle:
        query.stop()
    await_done(query)
    return _with_mean(sessions.closed())


def _window_sql(size_s: int, slide_s: int) -> str:
    # Every window [k*slide, k*slide+size) that contains the row, with epoch arithmetic.
    return f"""
WITH r AS (
  SELECT month, profit, epoch_us(arrival_ts) AS us,
         (floor(epoch_us(arrival_ts) / {slide_s * 1000000}) * {slide_s}) :: BIGINT AS last_start
  FROM shop_profits),
w AS (
  SELECT month, profit, last_start - k * {slide_s} AS ws
  FROM r, range(0, {size_s // slide_s}) t(k)
  WHERE (last_start - k * {slide_s}) * 1000000 + {size_s * 1000000} > us)
SELECT month, to_timestamp(ws) AS window_start, to_timestamp(ws + {size_s}) AS window_end,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS n, AVG(profit)::DOUBLE AS profit_avg
FROM w GROUP BY month, ws
"""


TUMBLING_PROCESSING_SQL = _window_sql(2, 2)
SLIDING_PROCESSING_SQL = _window_sql(2, 1)

SESSION_PROCESSING_SQL = """
WITH r AS (
  SELECT month, profit, arrival_ts,
         CASE WHEN LAG(arrival_ts) OVER (PARTITION BY month ORDER BY arrival_ts, seq) IS NULL
                OR epoch_us(arrival_ts) - epoch_us(LAG(arrival_ts) OVER (PARTITION BY month ORDER BY arrival_ts, seq)) > 1000000
              THEN 1 ELSE 0 END AS s, seq
  FROM shop_profits),
g AS (SELECT *, SUM(s) OVER (PARTITION BY month ORDER BY arrival_ts, seq) AS sid FROM r)
SELECT month, MIN(arrival_ts) AS window_start, MAX(arrival_ts) + INTERVAL 1 SECOND AS window_end,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS n, AVG(profit)::DOUBLE AS profit_avg
FROM g GROUP BY month, sid
"""
