"""A mixture of sources in given proportions, cut to exact word budgets.

Every document gets a random key by hash. Within each source documents are taken in key order until
the source's budget of words is spent, after as many whole passes as the budget holds. Keys are
cut into ranges; a prefix sum over the ranges' word counts finds the range where the budget ends,
and only that range's documents are sorted. So no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import with_positions
from eventide.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
RANGE_ROWS = 4096  # documents in a range of keys, on average


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: str = "doc_id", seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the doc_id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(2.0**53)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, ...) with the column target.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share the total size by
    weight, but none gets over ``max_epochs`` times its own size; what it leaves goes to the others
    by weight.
    """
    ranked = stored(with_positions(sources, [F.col("source").asc_nulls_last()], "place"), "sources")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    rows = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level, full = None, -1
    while True:
        over = F.lit(False) if level is None else F.col("most") <= F.col("weight") * F.lit(level)
        given, shares, now = rows.agg(
            F.sum(F.when(over, F.col("most")).otherwise(0)), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if now == full or not shares:
            break
        level, full = (total - given) / shares, now
    return rows.withColumn("target", F.least(F.col("most").cast("double"),
                                             F.col("weight") * F.lit(level or 0.0))
                           ).drop("place", "weight", "most")


def source_cuts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where to stop in each source of ``docs`` (source, key, size).

    Columns: source, source_size, target, epochs (whole passes), and for the pass that is cut short
    cut_key, cut_words and cut_size: smaller keys are taken whole, and documents of this key share
    cut_words, out of cut_size. Nothing of the last pass is taken where cut_key is null.
    """
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.ceil(F.count("*") / RANGE_ROWS).alias("ranges"))
    budget = F.round("target").cast("long")
    sources = stored(source_targets(sources, weights, max_epochs)
                     .withColumn("epochs", F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))),
                                                      F.lit(0)))
                     .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
                     .withColumnRenamed("source", "name"), "targets")
    same = F.col("source").eqNullSafe(F.col("name"))
    placed = docs.join(sources.select("name", "ranges", "rest"), same).withColumn(
        "range", F.floor(F.col("key") * F.col("ranges")))
    sums = placed.groupBy("name", "rest", "range").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (sums.withColumn("before", before)
            .filter("before < rest and before + words >= rest").drop("words", "rest"))
    tied = (placed.join(last.withColumnsRenamed({"name": "own", "range": "cut"}),
                        F.col("name").eqNullSafe(F.col("own")) & (F.col("range") == F.col("cut")))
            .groupBy("name", "rest", "before", "key").agg(F.sum("size").alias("cut_size")))
    so_far = F.coalesce(F.sum("cut_size").over(
        Window.partitionBy("name").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (tied.withColumn("cut_words", F.col("rest") - F.col("before") - so_far)
            .filter("cut_words > 0 and cut_words <= cut_size")
            .select(F.col("name").alias("cut_name"), F.col("key").alias("cut_key"), "cut_words", "cut_size"))
    return (sources.join(cuts, F.col("name").eqNullSafe(F.col("cut_name")), "left")
            .drop("cut_name", "ranges", "rest").withColumnRenamed("name", "source"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        seed: int = 0, doc_id: str = "doc_id", source: str = "source",
        text: str = "text") -> DataFrame:
    """``docs`` with size, source_size, target and taken.

    ``size`` counts a text's words (null: 0), ``taken`` the words the mix takes of it, repeats
    counted. A source's taken words add up to its target, rounded; the document at the cut is taken
    in part. Rows of equal doc_id in a source tie and share what is left at the cut in proportion
    to size, rounded down. Columns of ``docs`` with the names of new ones are replaced. An empty
    table gives an empty table, and empty texts are never taken.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = docs.select(F.col(source).alias("source"), random_key(doc_id, seed).alias("key"),
                        word_count(text).alias("size"))
    # As a stored table the cuts have a known size, so they are broadcast without moving the texts.
    cuts = stored(source_cuts(stored(sized, "sizes"), weights, max_epochs), "cuts").select(
        F.struct("source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size")
        .alias("_cut"))
    key, size = random_key(doc_id, seed), F.col("size")
    last = (F.when(key < F.col("_cut.cut_key"), size)
            .when(key == F.col("_cut.cut_key"),
                  F.floor(size * F.col("_cut.cut_words") / F.col("_cut.cut_size"))).otherwise(0))
    return (docs.withColumn("size", word_count(text))
            .join(cuts, F.col(source).eqNullSafe(F.col("_cut.source")))
            .select(*docs.columns, "size", "_cut.source_size", "_cut.target",
                    (F.col("_cut.epochs") * size + last).cast("long").alias("taken")))
