"""Preference pairs for training: one prompt and two completions with masks.

A pair is two conversations, one preferred to the other. They share their first turns up to the
first one that differs. The shared turns are the prompt, rendered once; the rest of each is a
completion, and only what the assistant says in it is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64  # turns rendered into one row
TRAINED = "assistant"


def rendered(messages: Column) -> Column:
    return F.concat_ws("", F.transform(messages, lambda m: F.concat(m["head"], m["body"])))


def trained_spans(messages: Column) -> Column:
    """Start and end, in characters, of each body that the assistant wrote."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(done: Column, m: Column) -> Column:
        body = done["at"] + F.length(m["head"])
        end = body + F.length(m["body"])
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["role"] == TRAINED, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(messages, start, add, lambda done: done["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Rows (pair_id, part, prompt, chosen, chosen_spans, rejected, rejected_spans).

    ``turns`` has pair_id, chosen (whether the turn belongs to the preferred conversation), turn,
    role and text. A span is the start and end of text to train on. A conversation of up to
    ``PART_TURNS`` turns is one row, part 0; longer ones go on in further parts, to be read in order,
    so no row or task holds a conversation of any length. Repeated rows count once. Turns of equal
    number are ordered by role and text, and a turn is shared only if all its messages are. Turns
    without number come first, in parts of their own (below 0). Null roles and texts are empty; a
    side without turns is an empty completion. Other columns are not read.
    """
    turns = turns.select(
        "pair_id", "chosen", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    number = F.coalesce("turn", F.lit(-(2**62)))
    messages = (turns.groupBy("pair_id", "turn", "role", "text")
                .agg(F.coalesce(F.bool_or("chosen"), F.lit(False)).alias("chosen"),
                     F.coalesce(F.bool_or(~F.col("chosen")), F.lit(False)).alias("rejected")))
    split = (messages.groupBy(F.col("pair_id").alias("pair"))
             .agg(F.min(F.when(F.col("chosen") != F.col("rejected"), number)).alias("split")))
    loose = -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1024))
    placed = (messages.join(split, F.col("pair_id").eqNullSafe(F.col("pair")))
              .withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), loose))
              .withColumn("shared", F.coalesce(number < F.col("split"), F.lit(True)))
              .withColumn("message", F.struct(
                  "turn", "role", "text", F.concat(F.lit("<|"), "role", F.lit("|>\n")).alias("head"),
                  F.concat("text", F.lit("<|end|>\n")).alias("body"))))
    kept = lambda side: F.sort_array(F.collect_list(F.when(side, F.col("message"))))
    sides = placed.groupBy("pair_id", "part").agg(
        kept(F.col("shared")).alias("_prompt"), kept(~F.col("shared") & F.col("chosen")).alias("_chosen"),
        kept(~F.col("shared") & F.col("rejected")).alias("_rejected"))
    return sides.select(
        "pair_id", "part", rendered(F.col("_prompt")).alias("prompt"),
        rendered(F.col("_chosen")).alias("chosen"), trained_spans(F.col("_chosen")).alias("chosen_spans"),
        rendered(F.col("_rejected")).alias("rejected"),
        trained_spans(F.col("_rejected")).alias("rejected_spans"))
