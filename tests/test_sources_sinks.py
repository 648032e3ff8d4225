"""Sources and sinks round-trip small rows written by the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from eventide.functions.parse import null_sentinel, split_fields
from eventide.operators.aggregates import group_avg, group_sum, top_row
from eventide.sources import sinks
from eventide.sources.text import (kafka_values, number_range, read_line_stream, read_lines,
                                   register_csv_table)
from eventide.streaming.runner import append_to_table


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_text_lines_drop_carriage_returns(spark):
    folder = scratch()
    with open(os.path.join(folder, "words.txt"), "w", newline="") as fh:
        fh.write("Nile\r\nnorth\r\n\r\nNile\r\n")
    rows = [r.value for r in read_lines(spark, folder).collect()]
    assert sorted(rows) == sorted(["Nile", "north", "", "Nile"])


def test_line_stream_reads_landed_files(spark):
    land, state = scratch(), scratch()
    for i, text in enumerate(["a b\n", "c\r\n"]):
        with open(os.path.join(land, f"part-{i}.txt"), "w", newline="") as fh:
            fh.write(text)
    append_to_table(read_line_stream(spark, land), f"{state}/out", f"{state}/cp")
    got = spark.read.parquet(f"{state}/out")
    assert sorted(r.value for r in got.collect()) == ["a b", "c"]
    assert got.filter(F.col("arrival_ts").isNull()).count() == 0


def test_csv_table_with_declared_schema(spark):
    folder = scratch()
    with open(os.path.join(folder, "sales.csv"), "w") as fh:
        fh.write("01-06-2026,June,Category5,Mug,12\n02-06-2026,June,Category5,Pen,x\n")
    t = register_csv_table(spark, folder, "sale_date string, month string, category string, "
                                          "product string, profit int", "sales_csv")
    rows = spark.sql("SELECT product, profit FROM sales_csv ORDER BY product").collect()
    assert [tuple(r) for r in rows] == [("Mug", 12), ("Pen", None)]
    assert t.count() == 2


def test_kafka_shaped_rows_decode_to_text(spark):
    rows = spark.createDataFrame([(bytearray(b"k"), bytearray(b"hello world"), "t", 0, 1)],
                                 "key binary, value binary, topic string, partition int, "
                                 "offset long").withColumn("timestamp", F.current_timestamp())
    assert [r.value for r in kafka_values(rows).collect()] == ["hello world"]


def test_number_range_includes_both_ends(spark):
    assert [r.value for r in number_range(spark, 3, 6).collect()] == [3, 4, 5, 6]


def test_delimited_and_text_sinks(spark):
    out = scratch()
    df = spark.createDataFrame([("a b ", 2), ("c", 1)], "line string, n long")
    sinks.write_delimited(df, f"{out}/csv", sep=" ")
    back = spark.read.schema("line string, n long").option("sep", " ").option(
        "ignoreTrailingWhiteSpace", "false").csv(f"{out}/csv")
    assert sorted(tuple(r) for r in back.collect()) == [("a b ", 2), ("c", 1)]
    sinks.write_text(df, f"{out}/text")
    assert sorted(r.value for r in spark.read.text(f"{out}/text").collect()) == ["(a b ,2)", "(c,1)"]
    sinks.write_routes(sinks.labelled(df, "x", "route"), f"{out}/routes")
    assert os.path.isdir(f"{out}/routes/route=x")


def test_positional_fields_and_null_sentinels(spark):
    df = spark.createDataFrame([("1,null,3",), ("'null',x",)], "s string")
    rows = df.select(*split_fields("s", ["a", "b", "c"], casts={"c": "int"})).collect()
    assert [tuple(r) for r in rows] == [("1", "null", 3), ("'null'", "x", None)]
    assert [r[0] for r in df.select(null_sentinel(F.split("s", ",")[0])).collect()] == ["1", None]


def test_grouped_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), ("b", 7), ("c", 7), ("c", None)],
                               "k string, v int")
    assert sorted(tuple(r) for r in group_sum(df, ["k"], "v").collect()) == [
        ("a", 5, 2), ("b", 7, 1), ("c", 7, 2)]
    assert {r.k: r.avg_v for r in group_avg(df, ["k"], "v", truncate=True).collect()}["a"] == 2
    assert [tuple(r) for r in top_row(df, "v", "k").collect()] == [("b", 7)]
