"""Conversations from messages that quote each other.

Messages quote what they answer in lines that start with ``>``, once per level.
All that a message says at one level is a passage.  Each passage is hashed
together with those quoted below it, and joined to the messages that wrote the
same, so that equal texts in different conversations are told apart by what they
answer.  A passage that was quoted in part is recognised by its lines.  If the
first level leads nowhere, the next ones are followed.  Answers form trees, each
of which becomes a conversation in reply order, without its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.tables import cut

QUOTE = r"^\s*((?:>[ \t]?)+)"
#: Normalised lines and passages shorter than this say too little about where they come from.
SHORTEST_LINE = 12


def _lines(text: Column) -> Column:
    """The lines of a text as (place, level, line without its marks)."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line, i: F.struct(
        i.alias("place"),
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE, "").alias("line"),
    ))


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"[\s\p{Z}]+", " ")))


def _below(passages: Column) -> Column:
    """Hashes of the first passage, the first two and so on, each with its number of passages and characters.

    One more stands for all of them and nothing below.
    """
    none = F.array().cast("array<struct<key: string, n: int, size: int>>")

    def longer(found: Column, passage: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        key = F.sha2(F.concat(F.coalesce(last["key"], F.lit("")), F.lit("\n"), passage["said"]), 256)
        return F.concat(found, F.array(F.struct(key.alias("key"), (F.size(found) + 1).alias("n"), (F.coalesce(last["size"], F.lit(0)) + F.length(passage["said"])).alias("size"))))

    return F.aggregate(F.concat(passages, F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("said")))), none, longer)


def parse(messages: DataFrame) -> DataFrame:
    """What each message says and quotes, as hashes: message_id, level, n, key.

    ``n`` counts the passages that a hash covers; it is 0 for the hash of a line.
    """
    lines = F.filter(F.transform(_lines(F.col("text")), lambda x: F.struct(x["level"].alias("level"), _normalised(x["line"]).alias("line"))), lambda x: x["line"] != "")
    read = messages.select("message_id", lines.alias("lines")).where(F.size("lines") > 0)
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    said = lambda k: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == k), lambda x: x["line"]), " ")
    passages = read.select("message_id", F.transform(levels, lambda k: F.struct(k.alias("level"), said(k).alias("said"))).alias("passages"))
    starts = passages.select("message_id", "passages", F.posexplode("passages").alias("i", "first"))
    whole = starts.select("message_id", "first.level", F.explode(_below(F.slice("passages", F.col("i") + 1, F.size("passages")))).alias("k")).where(F.col("k.size") >= SHORTEST_LINE)
    single = read.select("message_id", F.explode("lines").alias("l")).where(F.length("l.line") >= SHORTEST_LINE)
    return whole.select("message_id", "level", "k.n", "k.key").union(single.select("message_id", "l.level", F.lit(0), F.sha2("l.line", 256))).distinct()


def _latest_writers(keys: DataFrame) -> DataFrame:
    """Add to each quoted hash the latest earlier message that wrote it, as ``parent``.

    Rows are sorted over all tasks, so that a hash that very many messages share
    is searched in parts; each part also gets the last writer of the parts before.
    """
    rows = keys.withColumn("writer", F.when(F.col("level") == 0, F.col("message_id")))
    parts = cut(rows.repartitionByRange("n", "key", "message_id").withColumn("part", F.spark_partition_id()))
    ends = parts.groupBy("n", "key", "part").agg(F.max("writer").alias("writer"))
    split = ends.join(ends.groupBy("part").agg(F.min(F.struct("n", "key")).alias("low"), F.max(F.struct("n", "key")).alias("high")), "part").where("struct(n, key) in (low, high)")
    before = F.max("writer").over(Window.partitionBy("n", "key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = split.select("n", "key", "part", before.alias("earlier")).where("earlier is not null")
    # Among rows of one message, quotes come first: a message doesn't answer itself.
    so_far = Window.partitionBy("part", "n", "key").orderBy("message_id", F.col("writer").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = parts.withColumn("here", F.max("writer").over(so_far)).where("level > 0")
    return known.join(F.broadcast(earlier), ["n", "key", "part"], "left").withColumn("parent", F.coalesce("here", "earlier")).where("parent is not null")


def answered(keys: DataFrame) -> DataFrame:
    """The message that each quoting message answers: ``message_id``, ``parent``.

    The first level that leads to an earlier message decides, there the hash over
    the most passages, and without one the message behind most of the lines.  Of
    several messages that wrote the same, the latest before the answer is taken.
    """
    votes = _latest_writers(keys).groupBy("message_id", "level", "n", "parent").count()
    best = votes.groupBy("message_id").agg(F.max(F.struct((-F.col("level")).alias("near"), "n", "count", "parent")).alias("best"))
    return best.select("message_id", F.col("best.parent").alias("parent"))


def _roots(replies: DataFrame) -> DataFrame:
    """Follow answers up: the first message and the depth of each, by doubling the steps.

    A message that has reached its first one leaves the search.
    """
    moving = cut(replies.select("message_id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")))
    done = moving.limit(0)
    while not moving.isEmpty():
        up = done.union(moving).select(F.col("message_id").alias("via"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        stepped = cut(moving.join(up, F.col("root") == F.col("via"), "left").select(
            "message_id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")))
        done = done.union(stepped.where("not moved").drop("moved"))
        moving = stepped.where("moved").drop("moved")
    return done


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: one row per row of ``messages``.

    ``messages`` has message_id (a long that grows with time), role and text.
    Returns conversation_id (the first message's id), depth (answers above the
    message), message_id, parent, role and text without quoted lines.  A message
    that quotes nothing known starts a conversation of its own, as does one with
    a null text, which gives an empty text.  Rows without an id are kept with
    null in both ids.  Repeated rows give repeated results, an empty table an
    empty one.  Other columns are not read.
    """
    messages = messages.select(F.col("message_id").cast("long"), F.col("role"), F.col("text").cast("string"))
    replies = cut(answered(parse(messages.where("message_id is not null"))))
    placed = _roots(replies).join(replies, "message_id").select(F.col("message_id").alias("reply"), "root", "depth", "parent")
    own = F.filter(_lines(F.col("text")), lambda x: x["level"] == 0)
    text = F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", "")
    return messages.join(placed, F.col("message_id") == F.col("reply"), "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent", "role", text.alias("text"))
