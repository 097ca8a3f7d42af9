"""Conversations rebuilt from messages that quote one another.

Replies in mail and forums repeat what they answer, each line behind one ``>`` per level of quoting.
The levels of every message are taken apart and each passage is normalised and hashed. A reply is
joined to the message that wrote its first quoted level: by that text together with the level below
it, else by the text alone, else by its longest quoted paragraph. Where that message is missing, the
next level is looked for, and so on. Of several messages with the text, the nearest earlier one
counts. Messages that are linked by replies form a conversation, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored
from vulnlake.operators.graph import connected_components

#: Shorter passages, such as "Thanks!", don't tell which message wrote them.
LEAST_CHARACTERS = 10
_MARKS = r"^(?:[ \t]*>)+"
#: Lines that mail programs put before a quote, such as "On Monday, Ann wrote:".
_ATTRIBUTION = r"^(?:On|Am|Le|El) .*(?:wrote|schrieb.*|écrit|escribió) ?:$"


def _lines(text: Column) -> Column:
    """Lines with their level of quoting (0: the author's own) and without quote marks."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, _MARKS + " ?", "").alias("text")))


def _level(lines: Column, level: Column) -> Column:
    wanted = F.filter(lines, lambda line: (line["level"] == level) & ~line["text"].rlike(_ATTRIBUTION))
    return F.btrim(F.array_join(F.transform(wanted, lambda line: line["text"]), "\n"), F.lit(" \t\r\n"))


def _normal(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _keys(text: Column, below: Column) -> Column:
    """Hashes by which a passage is found: with what it answers, alone, and by paragraph, longest first.

    Each covers enough characters to tell who wrote it.
    """
    telling = lambda length: length >= LEAST_CHARACTERS
    paragraphs = F.filter(F.transform(F.split(text, r"\n\s*\n"), _normal), lambda p: telling(F.length(p)))
    by_length = F.reverse(F.array_sort(F.transform(paragraphs, lambda p: F.struct(F.length(p).alias("n"), p.alias("p")))))
    named = lambda kind, *parts: F.md5(F.concat_ws("\x1f", F.lit(kind), *parts))
    return F.when(_normal(text) == "", F.array().cast("array<string>")).otherwise(F.concat(
        F.array_compact(F.array(
            F.when(telling(F.length(_normal(text)) + F.length(_normal(below))), named("both", _normal(text), _normal(below))),
            F.when(telling(F.length(_normal(text))), named("whole", _normal(text))))),
        F.transform(by_length, lambda x: named("part", x["p"]))))


def _nearest_before(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """Add to ``quoted`` the ``parent_id``: the largest smaller ``message_id`` in ``own`` with the same ``key``.

    Ids are cut into ranges of about equally many rows. A range is searched by itself, then the last
    ids of the ranges before it, so a text that very many messages have is spread over the ranges.
    """
    ranges = int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = own.withColumn("own", F.lit(True)).unionByName(quoted.withColumn("own", F.lit(False)), allowMissingColumns=True)
    rows = stored(rows.repartitionByRange(ranges, "message_id").withColumn("range", F.spark_partition_id()), "quote-ranges")
    written = F.when(F.col("own"), F.col("message_id"))
    inside = Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        rows.groupBy("key", "range").agg(F.max(written).alias("last"))
        .select("key", "range", F.max("last").over(earlier).alias("before")).where("before is not null")
    )
    return (
        rows.withColumn("inside", F.max(written).over(inside)).where("not own").join(ends, ["key", "range"], "left")
        .withColumn("parent_id", F.coalesce("inside", "before")).where("parent_id is not null")
        .select(*quoted.columns, "parent_id")
    )


def linked_conversations(messages: DataFrame) -> DataFrame:
    """``(conversation_id, message_id, parent_id, role, text)`` for messages ``(message_id, role, text)``.

    Ids rise with time, so ordering a conversation by ``message_id`` puts every reply after what it
    answers. ``text`` is what the author added. ``parent_id`` is the nearest earlier message with the
    quoted text, of the shallowest level of quoting that is found; null if none is. Quotes of a few
    characters count only together with what they answer.
    ``conversation_id`` is the id of the conversation's first message. A null text counts as empty.
    Messages with the same id are one node and keep their rows.
    """
    lines = messages.select(F.col("message_id").cast("bigint").alias("message_id"), "role", _lines(F.col("text")).alias("lines"))
    text_at = lambda level: _level(F.col("lines"), level)
    depths = F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["level"])))
    quotes = F.transform(F.filter(depths, lambda level: level > 0), lambda level: F.struct(
        level.alias("level"), text_at(level).alias("text"), text_at(level + 1).alias("below")))
    written = stored(lines.select(
        "message_id", "role", text_at(F.lit(0)).alias("text"), text_at(F.lit(1)).alias("below"), quotes.alias("quotes")), "quote-levels")

    own = written.select("message_id", F.explode(_keys(F.col("text"), F.col("below"))).alias("key"))
    quoted = (
        written.select("message_id", F.explode("quotes").alias("quote"))
        .select("message_id", F.col("quote.level").alias("level"), F.posexplode(_keys(F.col("quote.text"), F.col("quote.below"))).alias("choice", "key"))
    )
    links = stored(
        _nearest_before(own, quoted).groupBy("message_id")
        .agg(F.min(F.struct("level", "choice", (-F.col("parent_id")).alias("nearest"))).alias("best"))
        .select("message_id", (-F.col("best.nearest")).alias("parent_id")), "reply-links")
    nodes = links.select(F.explode(F.array("message_id", "parent_id")).alias("node")).distinct()
    groups = connected_components(nodes, links.select(F.col("message_id").alias("src"), F.col("parent_id").alias("dst")))
    return (
        written.join(links, "message_id", "left").join(groups.withColumnRenamed("node", "message_id"), "message_id", "left")
        .select(F.coalesce("label", "message_id").alias("conversation_id"), "message_id", "parent_id", "role", "text")
    )
