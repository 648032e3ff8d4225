"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (coalescing, skew splits,
# runtime broadcast), and RocksDB for streaming state so large keyed state spills to disk, with
# changelog checkpointing so a micro-batch commit writes its changes instead of a snapshot.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "eventide",
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``checkpoint_dir`` must name a folder every executor can reach (HDFS, S3, a shared mount).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, cut lineage and write result tables below it, so it must be
    reachable from every executor. It is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the stages before them. So the
    shuffle files behind the table are of no more use, and Spark drops them once it is written.
    """
    return storage(df.sparkSession, name)(df)


def storage(spark: SparkSession, name: str, by: str | None = None,
            buckets: int = 1) -> Callable[[DataFrame], DataFrame]:
    """A function that does what ``stored`` does, in one place: each table replaces the one before.
    This suits work in rounds that need only their own tables.

    With ``by``, rows are put into ``buckets`` by that column, so that grouping by it later shuffles
    none of them.
    """
    path = job_folder(spark, name)
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))

    def store(df: DataFrame) -> DataFrame:
        before = spark.conf.get(DROP_SHUFFLES)
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            writer = df.write.mode("overwrite").format("parquet")
            if by:
                return bucketed(writer.bucketBy(buckets, by).option("path", path))
            writer.save(path)
        finally:
            spark.conf.set(DROP_SHUFFLES, before)
        return spark.read.schema(df.schema).parquet(path)

    def bucketed(writer: DataFrameWriter) -> DataFrame:
        """Spark keeps what it knows of buckets in its catalog, so the table is listed there until it is
        opened. Dropping it leaves the files, as it has a path of its own."""
        table = f"spark_catalog.default.stored_{uuid.uuid4().hex}"
        writer.saveAsTable(table)
        try:
            return spark.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")

    return store
