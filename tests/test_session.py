"""Tables stored in the shared folder."""

import os
import time
from collections import Counter

import pyarrow as pa

from eventide.session import DROP_SHUFFLES, storage, stored


def shuffle_files(spark) -> set[str]:
    """The shuffle files on the local disks of a session without other executors."""
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for top in disks.localDirsString() for _, _, files in os.walk(top)
            for f in files if f.startswith("shuffle_") and f.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    rows, before = spark.range(1000).repartition(4, "id"), spark.conf.get(DROP_SHUFFLES)
    kept = shuffle_files(spark)
    rows.write.format("noop").mode("overwrite").save()
    assert shuffle_files(spark) - kept  # a plain write keeps them
    kept = shuffle_files(spark)
    table = stored(rows, "stored-test")
    deadline = time.monotonic() + 20
    while shuffle_files(spark) - kept and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - kept
    assert table.count() == 1000 and spark.conf.get(DROP_SHUFFLES) == before


def test_storage_holds_only_its_last_table(spark):
    store = storage(spark, "storage-test")
    first = store(spark.range(5))
    assert first.count() == 5
    second = store(spark.range(7))
    assert second.count() == 7 and len(second.inputFiles()) <= 8
    assert {os.path.dirname(f) for f in first.inputFiles()} == {os.path.dirname(f) for f in second.inputFiles()}


def test_tables_stored_by_a_column_are_grouped_where_they_lie(spark):
    store = storage(spark, "places", by="place", buckets=3)
    tables = set(spark.catalog.listTables())
    for n in (50, 20):  # the second table takes the place of the first
        held = store(spark.range(n).selectExpr("if(id = 7, null, id % 10) as place", "id"))
    other = spark.range(30).selectExpr("id % 15 as place", "id as other")
    sizes = held.groupBy("place").cogroup(other.groupBy("place")).applyInArrow(
        lambda own, others: pa.table({"own": [own.num_rows], "others": [others.num_rows]}), "own long, others long")
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the other table
    assert Counter(map(tuple, sizes.collect())) == {(2, 2): 9, (1, 2): 1, (1, 0): 1, (0, 2): 5}
    assert set(spark.catalog.listTables()) == tables
    assert store(spark.range(0).selectExpr("id as place", "id")).count() == 0
