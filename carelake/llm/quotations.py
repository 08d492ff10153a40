"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quotes, and each further ``>`` is a level
deeper. What a message quotes at the first level was written by the message it
replies to, and what it quotes at the second level was quoted there. So three
kinds of keys are hashed: the whole passage with the quotes below it, the whole
passage, and each line. Every key leads to the message that wrote it last before
the quote. The fullest kind that was found decides on the parent, then the length
of the text in common. Following parents upwards by doubled steps gives each
message its conversation and depth.

The latest writer is found in one pass over keys sorted by time, so a line that
many wrote or quoted never forms pairs, and its range of times is split over tasks.

Defined results: null text is empty; blank lines are never linked; letter case and
spacing don't matter; a message that quotes nothing known starts a conversation;
rows repeated under one message_id are one message; rows without an id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import stored

_MARKS = r"^(\s?>)+"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Adds ``lines``: an array of level and body, and ``own``: the text without quotes."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("body")))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["body"]), "\n")
    return messages.withColumn("lines", lines).withColumn("own", F.trim(own))


def _passage(level: int) -> Column:
    """The normalised lines of one level that are not blank."""
    plain = F.transform(F.filter("lines", lambda x: x["level"] == level),
                        lambda x: F.lower(F.trim(F.regexp_replace(x["body"], r"\s+", " "))))
    return F.filter(plain, lambda x: x != "")


def _keys(passage: str, below: str, writes: bool) -> Column:
    """Keys of a passage: kind 2 with the quotes below it, kind 1 alone, kind 0 for each line."""
    def key(kind: int, length: Column, *parts: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(kind), *parts).alias("key"), F.lit(kind).alias("kind"),
                        length.cast("int").alias("length"), F.lit(writes).alias("writes"))

    whole, deeper = F.array_join(passage, "\n"), F.array_join(below, "\n")
    some = F.array(key(2, F.length(whole), whole, deeper), key(1, F.length(whole), whole))
    some = F.filter(some, lambda x: (F.size(passage) > 0) & ((x["kind"] < 2) | (F.size(below) > 0)))
    return F.concat(some, F.transform(F.array_distinct(passage), lambda line: key(0, F.length(line), line)))


def link_quotes(parsed: DataFrame) -> DataFrame:
    """The message that each message replies to: message_id, parent_id."""
    spark = parsed.sparkSession
    passages = parsed.select("message_id", "sent", *[_passage(n).alias(f"level_{n}") for n in range(3)])
    keys = passages.select("message_id", "sent", F.inline(F.concat(_keys("level_0", "level_1", True), _keys("level_1", "level_2", False))))
    # Ranges of keys and times: a frequent key has several, and its last writer in one holds on in the next.
    ranges = keys.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "sent", "writes", "message_id").withColumn(
        "place", F.spark_partition_id())
    before = Window.partitionBy("place", "key").orderBy("sent", "writes", "message_id").rowsBetween(Window.unboundedPreceding, 0)
    writer = F.struct(F.col("sent").alias("parent_sent"), F.col("message_id").alias("parent_id"))
    found = stored(ranges.withColumn("writer", F.last(F.when(F.col("writes"), writer), ignorenulls=True).over(before))
                   .select("message_id", "key", "kind", "length", "writes", "place", "writer"), "quote-writers")
    edges = (found.where("writes").groupBy("place").agg(F.max(F.struct("key", "writer")).alias("last"))
             .select("last.*", F.col("place").alias("after"), F.lead("place", 1, 2**31 - 1).over(Window.orderBy("place")).alias("until")))
    quotes = found.where("not writes")
    late = (quotes.where("writer is null").drop("writer").join(F.broadcast(edges), "key").where("after < place and place <= until"))
    columns = ["message_id", "kind", "length", "writer.parent_id", "writer.parent_sent"]
    votes = quotes.where("writer is not null").select(columns).unionByName(late.select(columns))
    votes = votes.groupBy("message_id", "parent_id", "parent_sent").agg(F.max("kind").alias("kind"), F.sum("length").alias("length"))
    return votes.groupBy("message_id").agg(
        F.max_by("parent_id", F.struct("kind", "length", "parent_sent", "parent_id")).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order, without quotes.

    ``messages`` has message_id, sent (any order of time) and text. Returns
    conversation_id (its first message), depth (0 for the first), message_id,
    parent_id and text.
    """
    parsed = stored(parse_quotes(messages.where("message_id is not null and sent is not null").dropDuplicates(["message_id"])), "parsed-messages")
    parents = stored(link_quotes(parsed), "parents")
    paths = stored(parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", F.coalesce("parent_id", "message_id").alias("above"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"), F.col("parent_id").isNull().alias("ended")), "paths")
    # Messages that have reached the first one of their conversation take no part in later steps.
    ended, climbing = paths.where("ended"), paths.where("not ended")
    while not climbing.isEmpty():
        upper = ended.unionByName(climbing).select(
            F.col("message_id").alias("above"), F.col("above").alias("higher"), F.col("depth").alias("more"), F.col("ended").alias("first"))
        step = stored(climbing.join(upper, "above").select(
            "message_id", F.col("higher").alias("above"), (F.col("depth") + F.col("more")).alias("depth"), F.col("first").alias("ended")), "paths")
        ended, climbing = ended.unionByName(step.where("ended")), step.where("not ended")
    paths = ended.drop("ended")
    return (
        parsed.select("message_id", "own").join(paths, "message_id").join(parents, "message_id", "left")
        .select(F.col("above").alias("conversation_id"), "depth", "message_id", "parent_id", F.col("own").alias("text"))
    )
