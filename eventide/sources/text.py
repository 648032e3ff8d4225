"""Text sources: files read line by line as a table or a stream, landing folders stamped with
arrival time, CSV files registered as named tables, Kafka-shaped records and number ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.parse import strip_cr


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: file_name, value (CR of CRLF removed)."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    strip_cr(F.col("value")).alias("value")))


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     stamp_arrival: bool = True) -> DataFrame:
    """Lines of files landing in folder ``path`` as a stream, oldest files first.

    With ``stamp_arrival`` each row gets ``arrival_ts``, the processing time of its micro-batch,
    for processing-time windows.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path).select(F.col("_metadata.file_path").alias("file_name"),
                                     strip_cr(F.col("value")).alias("value"))
    return lines.withColumn("arrival_ts", F.current_timestamp()) if stamp_arrival else lines


def register_csv_table(spark: SparkSession, path: str, schema: StructType | str, name: str,
                       sep: str = ",", header: bool = False) -> DataFrame:
    """Read CSV files with a declared schema and register them as the temporary view ``name``."""
    df = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
          .option("mode", "PERMISSIVE").csv(path))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def read_kafka(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Record values of a Kafka topic as a stream of text (needs the Kafka connector package)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_values(reader.load())


def kafka_values(records: DataFrame) -> DataFrame:
    """The ``value`` of Kafka-shaped rows (binary key/value plus metadata) decoded as text."""
    return records.select(F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrival_ts"))


def number_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The numbers ``first`` to ``last``, both included, as column ``value``."""
    return spark.range(first, last + 1).select(F.col("id").alias("value"))
