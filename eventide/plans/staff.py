"""Staff roster: running headcount per department excluding listed employees, and the current
roster kept by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import rolling as R
from eventide.operators.joins import anti_lookup
from eventide.session import job_folder
from eventide.sources.current import merge_feed
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.keyed import KeyedTable, running_on
from eventide.streaming.runner import foreach_batch

ROSTER, EXCLUDED = "staff_roster", "staff_exclusions"
ROSTER_KEEP = ["name", "role", "department", "dept_code"]


def kept_roster(roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Roster rows whose emp_id is on no exclusion row (only the id is matched)."""
    return anti_lookup(roster, exclusions, "emp_id")


def headcount_rows(kept: DataFrame, bucket_rows: int = R.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """seq, department, n: kept rows of the department (NULL is its own group) up to this one."""
    rows = R.running(kept.select("seq", "department"), ["department"], "seq",
                     {"n": R.rcount()}, bucket_rows)
    return rows.select("seq", "department", F.col("n").cast("long"))


def headcount_excluding(spark: SparkSession, folder: str) -> DataFrame:
    """Running headcount per department, skipping employees on the exclusion list.

    The roster is read as a stream; every micro-batch is filtered against the exclusion list
    as it stands then (re-read, broadcast when small), and kept rows are appended to a table.
    Counts run over the kept table in seq order.
    """
    base = job_folder(spark, "headcount_excluding")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        exclusions = read_table(spark, folder, EXCLUDED)
        kept_roster(batch, exclusions).write.mode("overwrite").parquet(
            f"{base}/kept/batch_id={batch_id}")

    foreach_batch(read_stream(spark, folder, ROSTER), each_batch, f"{base}/checkpoint")
    kept = spark.read.parquet(f"{base}/kept").drop("batch_id")
    # Exclusions that landed after a record's micro-batch count too.
    return headcount_rows(kept_roster(kept, read_table(spark, folder, EXCLUDED)))


def staff_roster_current(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Current roster: each employee's latest record, its seq and number of versions. A rerun with
    the same ``path`` merges only records that have landed since."""
    return merge_feed(spark, path or job_folder(spark, "staff_roster_current"),
                      read_stream(spark, folder, ROSTER), "emp_id", "seq", ROSTER_KEEP, latest=True,
                      count_as="versions", last_as="last_seq").select(
        "emp_id", *ROSTER_KEEP, "last_seq", "versions")


HEADCOUNT_EXCLUDING_SQL = """
SELECT seq, department, COUNT(*) OVER (PARTITION BY department ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM staff_roster WHERE emp_id NOT IN (SELECT emp_id FROM staff_exclusions)
"""

STAFF_ROSTER_CURRENT_SQL = """
SELECT emp_id, arg_max({'v': name}, seq).v AS name, arg_max({'v': role}, seq).v AS role,
       arg_max({'v': department}, seq).v AS department, arg_max({'v': dept_code}, seq).v AS dept_code,
       MAX(seq) AS last_seq, COUNT(*) AS versions
FROM staff_roster GROUP BY emp_id
"""


# ---------------------------------------------------------------- history of the roster

def staff_history(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Every employee's versions: what was on record, from when until when, and in how many records.

    Records are read as a stream and merged into the history: an employee's last record and number of
    versions pass from one micro-batch to the next, and a version that goes on gets more records. Pass
    the same ``checkpoint`` folder to merge what has landed since.
    """
    base = checkpoint or job_folder(spark, "staff_history")
    content = ", ".join(f"{c}: string" for c in ROSTER_KEEP)
    records = KeyedTable(spark, f"{base}/records", ["emp_id"], f"emp_id string, _last struct<seq: long, {content}>")
    versions = KeyedTable(spark, f"{base}/versions", ["emp_id"], "emp_id string, version long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = running_on(records, batch_id, batch.select("emp_id", "seq", "arrival_ts", *ROSTER_KEEP), "seq",
                          {"_last": R.rmax(F.struct("seq", *ROSTER_KEEP))}, before=True)
        same = F.col("_last").isNotNull()
        for c in ROSTER_KEEP:
            same = same & F.col(c).eqNullSafe(F.col(f"_last.{c}"))
        changes = rows.withColumn("_new", (~same).cast("long")).drop("_last")
        numbered = running_on(versions, batch_id, changes, "seq", {"version": R.rsum("_new")})
        (numbered.groupBy("emp_id", "version", *ROSTER_KEEP)
         .agg(F.min(F.struct("seq", "arrival_ts")).alias("first"), F.count("*").alias("records"))
         .write.mode("overwrite").parquet(f"{base}/history/batch_id={batch_id}"))

    foreach_batch(read_stream(spark, folder, ROSTER), each_batch, f"{base}/checkpoint")
    history = (spark.read.parquet(f"{base}/history").groupBy("emp_id", "version", *ROSTER_KEEP)
               .agg(F.min("first").alias("first"), F.sum("records").alias("records"))
               .withColumn("valid_from", F.col("first.arrival_ts")))
    following = F.lead("valid_from").over(Window.partitionBy("emp_id").orderBy("version"))
    return history.select("emp_id", "version", *ROSTER_KEEP, "valid_from", following.alias("valid_to"), "records")


STAFF_HISTORY_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER w AS nth, LAG({'n': name, 'r': role, 'd': department, 'c': dept_code}) OVER w
                     IS NOT DISTINCT FROM {'n': name, 'r': role, 'd': department, 'c': dept_code} AS same
           FROM staff_roster WINDOW w AS (PARTITION BY emp_id ORDER BY seq)),
v AS (SELECT *, SUM(CASE WHEN nth = 1 OR NOT same THEN 1 ELSE 0 END) OVER (PARTITION BY emp_id ORDER BY seq) AS version FROM r),
h AS (SELECT emp_id, CAST(version AS BIGINT) AS version, name, role, department, dept_code,
             arg_min(arrival_ts, seq) AS valid_from, COUNT(*) AS records FROM v GROUP BY ALL)
SELECT emp_id, version, name, role, department, dept_code, valid_from,
       LEAD(valid_from) OVER (PARTITION BY emp_id ORDER BY version) AS valid_to, records FROM h
"""
