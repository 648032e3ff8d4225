"""Declared schemas of the event feeds, and readers that load a feed as a table or a stream.

A feed lives in a folder as ``<name>.parquet`` (a file or a folder of part files). Readers always
pass the declared schema, so a stream never infers types and a table scan reads only the columns
a job selects (Parquet column pruning) with its filters pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType, DoubleType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "card_txns": _schema(("seq", L), ("arrival_ts", T), ("txn_id", S), ("event_ts", T),
                         ("city", S), ("customer_id", S), ("account", S), ("card", S),
                         ("amount", I)),
    "watch_customers": _schema(("seq", L), ("arrival_ts", T), ("customer_id", S), ("account", S)),
    "lost_cards": _schema(("seq", L), ("arrival_ts", T), ("card", S), ("reported_at", T),
                          ("holder", S), ("status", S)),
    "trades": _schema(("seq", L), ("arrival_ts", T), ("symbol", S), ("trade_date", S),
                      ("trade_time", S), ("price", D), ("volume", I)),
    "post_lines": _schema(("seq", L), ("arrival_ts", T), ("value", S)),
    "landed_lines": _schema(("file_name", S), ("line_no", L), ("arrival_ts", T), ("value", S)),
    "cab_trips": _schema(("cab_id", S), ("plate", S), ("cab_type", S), ("driver", S),
                         ("ongoing", S), ("pickup", S), ("destination", S), ("passengers", S)),
    "site_visits": _schema(("seq", L), ("arrival_ts", T), ("user_id", S), ("network", S),
                           ("ip", S), ("country", S), ("website", S), ("time_spent", I)),
    "country_codes": _schema(("country_id", S), ("country_name", S), ("calling_code", S),
                             ("currency", S)),
    "shop_profits": _schema(("seq", L), ("arrival_ts", T), ("sale_date", S), ("month", S),
                            ("category", S), ("product", S), ("profit", I)),
    "staff_roster": _schema(("seq", L), ("arrival_ts", T), ("emp_id", S), ("name", S),
                            ("role", S), ("department", S), ("dept_code", S)),
    "staff_exclusions": _schema(("seq", L), ("arrival_ts", T), ("emp_id", S), ("name", S),
                                ("role", S), ("department", S), ("dept_code", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load feed ``name`` from ``folder`` as a table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isFile()


TRIGGER_BYTES = 1_000_000_000_000


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int = TRIGGER_BYTES) -> DataFrame:
    """Read feed ``name`` as a stream of new files, with its declared schema.

    The file source watches ``folder`` and picks the feed's files by name, so other feeds
    landing in the same folder are ignored. Files are taken oldest first; a feed whose files
    land in ``seq`` order therefore streams in ``seq`` order across micro-batches. A micro-batch
    takes at most ``max_bytes_per_trigger`` of them (or one larger file), so that a long backlog is
    worked off in steps that can be repeated, or ``max_files_per_trigger`` files if given.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    path = table_path(folder, name)
    if _is_file(spark, path):
        # A single-file feed: watch its folder and select the file by name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
