"""Rebuilds conversations from messages that quote what they answer.

Lines that begin with ``>`` signs are quotes; their number is the nesting level. A reply's
first level is what its parent said and the second what the parent quoted itself, so the
hash of both leads to the parent even where many messages say the same. Replies that
dropped the second level are looked up by the first alone. Replies that quote only parts are
looked up by each quoted paragraph and line. Each hash leads to the latest earlier message
that has it. That takes one sorted pass instead of a join, so no rows are
added however common a message is, and ranges of ids share the work on a common hash.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizstar.session import materialize

QUOTE = r"^(?:[ \t]?>)+"
RANGES = 64


def _said(lines: Column, level: int) -> Column:
    """The text at one nesting level, without signs; null if there is none but blank lines."""
    at_level = F.filter(lines, lambda x: x["level"] == level)
    text = F.trim(F.array_join(F.transform(at_level, lambda x: x["text"]), "\n"), F.lit(" \t\r\n"))
    return F.when(text != "", text)


def _key(*parts: Column) -> Column:
    """Hash of passages regardless of case, spacing and line breaks; null if the first is."""
    plain = [F.lower(F.trim(F.regexp_replace(p, r"\s+", " "))) for p in parts]
    return F.when(parts[0].isNotNull(), F.unhex(F.sha1(F.to_json(F.array(*plain)))))


def _passages(lines: Column, level: int) -> Column:
    """Hashes of the paragraphs and lines at one nesting level; other levels end a paragraph."""
    text = F.transform(lines, lambda x: F.when(x["level"] == level, x["text"]).otherwise(""))
    paragraphs = F.split(F.array_join(text, "\n"), r"\n\s*\n")
    return F.transform(F.filter(F.concat(paragraphs, text), lambda x: x.rlike(r"\S")), lambda x: _key(x))


def split_quotes(messages: DataFrame) -> DataFrame:
    """message_id, what the message says itself, its first two levels of quotes, and the passages of
    what it says and of the first level."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE + " ?", "").alias("text")))
    parsed = messages.select("message_id", lines.alias("lines"))
    return parsed.select(
        "message_id", *(_said(F.col("lines"), i).alias(n) for i, n in enumerate(("said", "quoted", "quoted_twice"))),
        *(_passages(F.col("lines"), i).alias(n) for i, n in enumerate(("said_passages", "quoted_passages"))))


def _range_of(value: Column, bounds: list, first: int = 0) -> Column:
    """The number of sorted ``bounds`` that are not above a value, by binary search."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(value < F.lit(bounds[half]), _range_of(value, bounds[:half], first)).otherwise(
        _range_of(value, bounds[half + 1:], first + half + 1))


def _latest_before(parts: DataFrame) -> DataFrame:
    """message_id, key and candidate: for each key a message asks for, the latest earlier message that has it.

    The rows of a key are split into ranges of ids, each of which starts with the last
    message of the ranges before it.
    """
    sample = parts.select("message_id").distinct().orderBy(F.xxhash64("message_id")).limit(16 * RANGES)
    bounds = sorted(row.message_id for row in sample.collect())[16::16]

    def of(keys: str, has: bool) -> Column:
        return F.transform(keys, lambda key: F.struct(key.alias("key"), F.lit(has).alias("has")))

    keys = parts.select("message_id", F.explode(F.concat(of("has", True), of("asks", False))).alias("k"))
    keys = keys.select("k.*", "message_id", _range_of(F.col("message_id"), bounds).alias("range"))
    holder = F.max(F.when(F.col("has"), F.col("message_id")))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = keys.groupBy("key", "range").agg(holder.alias("last"), F.bool_or(~F.col("has")).alias("asked")).select(
        "key", F.lit(True).alias("has"), F.max("last").over(before).alias("message_id"), "range", "asked")
    carried = carried.where("asked and message_id is not null").drop("asked")
    # A message asks before it has, so that it never finds itself.
    so_far = Window.partitionBy("key", "range").orderBy("message_id", "has").rowsBetween(Window.unboundedPreceding, 0)
    found = keys.unionByName(carried).select("message_id", "key", "has", holder.over(so_far).alias("candidate"))
    return found.where("not has and candidate is not null").drop("has")


def link_replies(messages: DataFrame) -> DataFrame:
    """message_id, parent_id (null for a message that answers none found) and the text without quotes.

    A parent is always an earlier message, the ids being in order of time. Of the messages
    found it is the one that has most of what the reply asks for, and of these the latest.
    """
    has = F.array(_key(F.col("said"), F.col("quoted")), _key(F.col("said")))
    asks = F.array(_key(F.col("quoted"), F.col("quoted_twice")), _key(F.col("quoted")))
    parts = materialize(split_quotes(messages).select(
        "message_id", "said", F.array_distinct(F.concat(F.array_compact(has), "said_passages")).alias("has"),
        F.array_distinct(F.concat(F.array_compact(asks), "quoted_passages")).alias("asks")), "message-parts")
    known = parts.where("message_id is not null")
    found = _latest_before(known).groupBy("message_id").agg(F.collect_set("key").alias("keys"), F.collect_set("candidate").alias("candidates"))
    shared = F.size(F.array_intersect("keys", "has")).alias("shared")
    parents = (
        found.select("message_id", "keys", F.explode("candidates").alias("candidate"))
        .join(known.select(F.col("message_id").alias("candidate"), "has"), "candidate")
        .groupBy("message_id").agg(F.max(F.struct(shared, "candidate")).alias("best")))
    return parts.join(parents, "message_id", "left").select(
        "message_id", F.col("best.candidate").alias("parent_id"), F.coalesce("said", F.lit("")).alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """conversation_id, depth, message_id, parent_id and text of every message.

    conversation_id is the first message of the thread and depth the number of replies that
    lead from it; ordered by depth and message_id a conversation reads in reply order. Each
    round doubles how far back every message looks, so long threads take few rounds. Null and
    empty texts are messages that say nothing; repeated rows stay, each in the same place; a
    message without an id is a conversation of its own.
    """
    linked = materialize(link_replies(messages), "reply-links")
    links = linked.where("message_id is not null").groupBy("message_id").agg(F.min("parent_id").alias("parent_id"))
    state = links.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("int").alias("depth"))
    state = materialize(state.withColumn("open", F.col("depth") > 0), "reply-ancestors")
    while not (moving := state.where("open")).isEmpty():
        higher = state.where("depth > 0").select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = moving.join(higher, "up", "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"))
        state = materialize(state.where("not open").unionByName(moved), "reply-ancestors")
    return linked.join(state, "message_id", "left").select(
        F.col("up").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "text")
