"""Count batches per customer: every 10 consecutive transactions (in seq order) form a batch.

Table form: positions from the bucketed running count, then a grouped aggregate per
(customer, batch). Stream form: the same within each micro-batch, going on from the open batch of
every customer, which is kept in hash buckets next to the stream's offsets. So no task holds a whole
customer, the job stops and resumes without losing or repeating a batch, and a customer's open batch
can be looked up by reading one bucket.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.batches import batch_groups
from eventide.operators.joins import semi_lookup
from eventide.operators.rolling import DEFAULT_BUCKET_ROWS, rcount, rsum, running
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.keyed import KeyedTable
from eventide.streaming.runner import foreach_batch

TXNS, REQUESTS = "card_txns", "watch_customers"
FULL_BATCHES = "customer_id string, batch_no long, total long, first_seq long, last_seq long"


def full_batches(txns: DataFrame, size: int = 10, digest: bool = False) -> DataFrame:
    """Full batches only: customer_id, batch_no, n, total, first_seq, last_seq (and digest)."""
    groups = batch_groups(txns.select("customer_id", "seq", "amount"), "customer_id", "seq",
                          "amount", size, digest)
    return groups.filter(F.col("n") == size)


def open_tails(txns: DataFrame, size: int = 10) -> DataFrame:
    """customer_id, pending_rows, pending_sum: the rows after each customer's last full batch."""
    groups = batch_groups(txns.select("customer_id", "seq", "amount"), "customer_id", "seq",
                          "amount", size)
    return groups.filter(F.col("n") < size).select(
        "customer_id", F.col("n").cast("long").alias("pending_rows"),
        F.col("total").alias("pending_sum"))


def count_batch_digest(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per customer, every 10 consecutive amounts concatenated, with their sum and count."""
    return full_batches(read_table(spark, folder, TXNS), size, digest=True).select(
        "customer_id", "batch_no", "digest", "total", F.col("n").cast("long"))


OPEN = "customer_id string, batch_no long, n long, total long, first_seq long, last_seq long"


def open_batches(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """The newest batch of every customer, as a count-batch job with this checkpoint keeps it."""
    return KeyedTable(spark, f"{checkpoint}/open_batches", ["customer_id"], OPEN)


def batches_on(state: KeyedTable, batch_id: int, txns: DataFrame, size: int = 10,
               bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The batches of ``size`` rows, and the open ones, that hold transactions of a micro-batch. They
    are persisted, as the state and the caller both need them.

    A customer's rows are numbered on from those of earlier micro-batches, in pieces of
    ``bucket_rows``, and added to the batch that was open. ``state`` then holds each customer's
    newest batch.
    """
    rows = txns.select("customer_id", "seq", "amount")
    last = state.before(batch_id, rows)
    seen = last.select("customer_id", ((F.col("batch_no") - 1) * size + F.col("n")).alias("_rn"))
    numbered = running(rows, ["customer_id"], "seq", {"_rn": rcount()}, bucket_rows, start=seen)
    new = numbered.select("customer_id", F.expr(f"(_rn - 1) div {size} + 1").alias("batch_no"),
                          F.lit(1).alias("n"), F.coalesce("amount", F.lit(0)).alias("total"),
                          F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"))
    # The open batches of customers without new rows come along and stay as they are.
    batches = (new.union(last.filter(F.col("n") < size)).groupBy("customer_id", "batch_no")
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                    F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))).persist()
    newest = F.max_by(F.struct("batch_no", "n", "total", "first_seq", "last_seq"), "batch_no")
    state.write(batch_id, batches.groupBy("customer_id").agg(newest.alias("_b")).select("customer_id", "_b.*"))
    return batches


def run_count_batches(spark: SparkSession, folder: str, out: str, checkpoint: str, size: int = 10,
                      max_restarts: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the count batches as a stream over all available input into Parquet files at ``out``.

    The checkpoint keeps input offsets and the customers' open batches. A failed run is restarted
    from it up to ``max_restarts`` times. A micro-batch writes a folder of its own, which a replay
    rewrites, so restarts neither lose nor repeat batches.
    """
    state = open_batches(spark, checkpoint)

    def each_batch(txns: DataFrame, batch_id: int) -> None:
        batches = batches_on(state, batch_id, txns, size)
        (batches.filter(F.col("n") == size).drop("n")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        batches.unpersist()

    for attempt in range(max_restarts + 1):
        try:
            foreach_batch(read_stream(spark, folder, TXNS, max_files_per_trigger), each_batch, checkpoint)
            break
        except StreamingQueryException:
            if attempt == max_restarts:
                raise
    return spark.read.schema(FULL_BATCHES).parquet(out).drop("batch_id")


def count_batch_sum(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per customer, the amount total of every 10 consecutive transactions, as a stream."""
    base = job_folder(spark, "count_batch_sum")
    return run_count_batches(spark, folder, f"{base}/out", f"{base}/checkpoint", size)


def resumable_aggregation(spark: SparkSession, folder: str, checkpoint: str | None = None,
                          out: str | None = None, size: int = 10) -> DataFrame:
    """Count batches as an incremental job: rerun with the same ``checkpoint`` and ``out`` to
    continue after a stop or when more input has landed; the result equals one uninterrupted
    run over all input."""
    base = job_folder(spark, "resumable_aggregation")
    return run_count_batches(spark, folder, out or f"{base}/out",
                             checkpoint or f"{base}/checkpoint", size)


def stored_open_batches(spark: SparkSession, checkpoint: str, customers: list[str] | None = None,
                        size: int = 10) -> DataFrame:
    """The open batches in a count-batch job's state, of all customers or only of ``customers``,
    whose buckets alone are then read."""
    wanted = None if customers is None else spark.createDataFrame([(c,) for c in customers], "customer_id string")
    rows = open_batches(spark, checkpoint).now(wanted).filter(F.col("n") < size)
    if customers is not None:
        rows = rows.filter(F.col("customer_id").isin(customers))
    return rows.select("customer_id", F.col("n").alias("pending_rows"), F.col("total").alias("pending_sum"))


def state_lookup(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per customer, the open batch the count-batch job holds after all input, read from its
    stored state."""
    base = job_folder(spark, "state_lookup")
    run_count_batches(spark, folder, f"{base}/out", f"{base}/checkpoint", size)
    return stored_open_batches(spark, f"{base}/checkpoint", size=size)


# ---------------------------------------------------------------- state on request

def open_batches_at(requests: DataFrame, txns: DataFrame, last: DataFrame, size: int = 10,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The open batch of each request's customer when the request came: seq, customer_id,
    pending_rows and pending_sum (NULL if there are none).

    ``last`` holds the customers' newest batches before ``txns``. An open one takes its place in the
    sequence as one row that counts for several; a request counts for none.
    """
    rows = (txns.select("customer_id", "seq", F.lit(1).cast("long").alias("n"),
                        F.coalesce("amount", F.lit(0)).cast("long").alias("total"), F.lit(True).alias("counts"))
            .union(last.filter(F.col("n") < size).select("customer_id", "last_seq", "n", "total", F.lit(True)))
            .union(requests.select("customer_id", "seq", F.lit(0), F.lit(0), F.lit(False))))
    placed = running(rows, ["customer_id"], "seq", {"_pos": rsum("n")}, bucket_rows, ties="counts")
    batch = F.expr(f"(_pos - int(counts)) div {size}")
    upto = (Window.partitionBy("customer_id", batch).orderBy("seq", "counts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = placed.withColumns({"pending_rows": F.sum("n").over(upto), "_sum": F.sum("total").over(upto)})
    return found.filter(~F.col("counts")).select(
        "seq", "customer_id", "pending_rows", F.when(F.col("pending_rows") > 0, F.col("_sum")).alias("pending_sum"))


def state_on_request(spark: SparkSession, folder: str, size: int = 10, checkpoint: str | None = None) -> DataFrame:
    """For each listing on the watch list, the open transaction batch that its customer had then.

    Transactions are read as a stream that keeps every customer's newest batch (see ``batches_on``).
    Listings are read as another, after it. A listing is answered from the state before the
    micro-batch of transactions that it falls into and from those transactions that precede it; only
    the listed customers' buckets and rows are read. So it does not matter how either feed is cut.
    Pass the same ``checkpoint`` folder to resume.
    """
    base = checkpoint or job_folder(spark, "state_on_request")
    state = open_batches(spark, base)

    def on_txns(txns: DataFrame, batch_id: int) -> None:
        batches_on(state, batch_id, txns, size).unpersist()
        (txns.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).filter("last is not null")
         .write.mode("overwrite").parquet(f"{base}/steps/batch_id={batch_id}"))

    def on_requests(requests: DataFrame, batch_id: int) -> None:
        steps = (spark.read.schema("first long, last long, batch_id int").parquet(f"{base}/steps")
                 .orderBy("batch_id").collect())  # one row for each micro-batch of transactions
        txns = read_table(spark, folder, TXNS)
        answers, ended = None, -1
        for step in [*steps, None]:
            # The last requests come after all transactions, so the state as it is now answers them.
            own = requests.filter(F.col("seq") > ended)
            if step is not None:
                own, ended = own.filter(F.col("seq") <= step["last"]), step["last"]
            if own.isEmpty():
                continue
            if step is None:
                rows, last = txns.limit(0), state.now(own)
            else:
                newest = own.agg(F.max("seq")).first()[0]
                rows = semi_lookup(txns.filter(F.col("seq").between(step["first"], newest)), own, "customer_id")
                last = state.before(step["batch_id"], own)
            found = open_batches_at(own, rows, last.join(own, "customer_id", "left_semi"), size)
            answers = found if answers is None else answers.union(found)
        if answers is not None:
            answers.write.mode("overwrite").parquet(f"{base}/answers/batch_id={batch_id}")

    foreach_batch(read_stream(spark, folder, TXNS), on_txns, f"{base}/checkpoint/txns")
    foreach_batch(read_stream(spark, folder, REQUESTS), on_requests, f"{base}/checkpoint/requests")
    return spark.read.schema("seq long, customer_id string, pending_rows long, pending_sum long").parquet(
        f"{base}/answers").drop("batch_id")


STATE_ON_REQUEST_SQL = """
WITH t AS (SELECT w.seq, w.customer_id, t.amount,
                  ROW_NUMBER() OVER (PARTITION BY w.seq ORDER BY t.seq) AS rn, COUNT(*) OVER (PARTITION BY w.seq) AS n
           FROM watch_customers w JOIN card_txns t ON t.customer_id = w.customer_id AND t.seq < w.seq)
SELECT w.seq, w.customer_id, COUNT(t.rn) AS pending_rows,
       CAST(SUM(CASE WHEN t.rn IS NOT NULL THEN coalesce(t.amount, 0) END) AS BIGINT) AS pending_sum
FROM watch_customers w LEFT JOIN t ON t.seq = w.seq AND t.rn > t.n // 10 * 10 GROUP BY w.seq, w.customer_id
"""


def _batches_sql(digest: bool) -> str:
    extra = ("string_agg(coalesce(CAST(amount AS VARCHAR), ''), '' ORDER BY seq) AS digest, "
             if digest else "")
    cols = ("customer_id, batch_no, digest, total, n" if digest
            else "customer_id, batch_no, total, first_seq, last_seq")
    return f"""
WITH r AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY seq) - 1) // 10 + 1 AS batch_no
           FROM card_txns),
g AS (SELECT customer_id, CAST(batch_no AS BIGINT) AS batch_no, {extra}
             CAST(SUM(coalesce(amount, 0)) AS BIGINT) AS total, MIN(seq) AS first_seq,
             MAX(seq) AS last_seq, COUNT(*) AS n
      FROM r GROUP BY customer_id, batch_no)
SELECT {cols} FROM g WHERE n = 10
"""


COUNT_BATCH_SUM_SQL = _batches_sql(False)
COUNT_BATCH_DIGEST_SQL = _batches_sql(True)

STATE_LOOKUP_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM card_txns GROUP BY customer_id),
r AS (SELECT t.*, ROW_NUMBER() OVER (PARTITION BY t.customer_id ORDER BY seq) AS rn, c.n
      FROM card_txns t JOIN c USING (customer_id))
SELECT customer_id, COUNT(*) AS pending_rows, CAST(SUM(coalesce(amount, 0)) AS BIGINT) AS pending_sum
FROM r WHERE rn > (n // 10) * 10 GROUP BY customer_id
"""
