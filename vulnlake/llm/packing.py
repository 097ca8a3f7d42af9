"""Packing documents into training sequences of several permitted lengths.

Documents are placed longest first. Each goes to the open sequence in which it leaves the least room.
If it fits none, a new sequence is opened, at the permitted length with the least expected cost per
word: padding counts, as far as the documents still to come can't fill the room, and so does a fixed
cost per sequence. At the end every sequence shrinks to the shortest permitted length that holds it.

Documents are dealt into groups by a hash of their id. Groups are packed side by side and only lengths
travel to them, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vulnlake.llm.text import word_count

#: Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 32
GROUP_ROWS = 20_000


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size its sequence and its offset there, and for each sequence its final length.

    No size may exceed the largest permitted length. Equal sizes are placed in the given order.
    """
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    to_come = np.concatenate((np.cumsum(falling[::-1])[::-1], [0]))
    first_within = {room: int(np.searchsorted(-falling, -room)) for room in range(max(lengths) + 1)}
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened: list[int] = []
    used: list[int] = []
    rooms: list[tuple[int, int]] = []
    for turn, (at, size) in enumerate(zip(order.tolist(), falling.tolist(), strict=True)):
        found = bisect_left(rooms, (size, -1))
        if found < len(rooms):
            room, number = rooms.pop(found)
        else:
            def cost(length: int) -> float:
                fill = min(length - size, int(to_come[max(turn + 1, first_within[length - size])]))
                return (length + SEQUENCE_COST) / max(1, size + fill)

            room = min((x for x in lengths if x >= size), key=cost)
            number = len(opened)
            opened.append(room)
            used.append(0)
        sequence[at], offset[at] = number, used[number]
        used[number] += size
        insort(rooms, (room - size, number))
    permitted = np.array(sorted(lengths))
    return sequence, offset, permitted[np.searchsorted(permitted, np.array(used, np.int64))]


def pack(items: DataFrame, key: str = "doc_id", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place rows with a column ``n_words`` (at most the largest length) into sequences.

    Adds ``sequence_id``, ``capacity`` and ``offset``. A row without words takes no room. An empty
    table gives an empty result.
    """
    groups = max(1, -(-items.count() // GROUP_ROWS))
    schema = StructType([*items.schema, StructField("sequence_id", LongType()), StructField("capacity", IntegerType()),
                         StructField("offset", IntegerType())])

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(list(rows.columns[:-1]), ignore_index=True)
        sequence, offset, capacity = best_fit(rows["n_words"].to_numpy(np.int64), lengths)
        return rows.assign(sequence_id=sequence * groups + group[0], capacity=capacity[sequence], offset=offset)

    dealt = items.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def _pieces(longest: int) -> Column:
    """Numbers of the pieces of a document: one, or more if it is longer than the longest sequence."""
    return F.sequence(F.lit(0), F.greatest(F.ceil(F.col("all_words") / longest) - 1, F.lit(0)).cast("int"))


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where every document goes: ``(doc_id, piece, first_word, n_words, sequence_id, capacity, offset)``.

    A document longer than the longest sequence is cut into pieces of that many words and a rest.
    Null and empty texts have no words and take no room. Repeated rows are packed each.
    """
    return _packed(docs.select("doc_id", F.lit(1).alias("repeat"), word_count(F.col("text")).alias("all_words")),
                   max(lengths), lengths).drop("repeat")


def _packed(sized: DataFrame, longest: int, lengths: tuple[int, ...]) -> DataFrame:
    items = sized.withColumn("piece", F.explode(_pieces(longest))).select(
        "doc_id", "repeat", "piece", (F.col("piece") * F.lit(longest)).cast("bigint").alias("first_word"),
        F.least(F.lit(longest), F.col("all_words") - F.col("piece") * longest).cast("int").alias("n_words"))
    return pack(items, lengths=lengths)


def packed_texts(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Like ``pack_documents``, with the text of every piece; a document's pieces add up to its text.

    Documents without an id are told apart by their text.
    """
    longest = max(lengths)
    repeats = Window.partitionBy("_key").orderBy("all_words", "_text_hash")
    measured = docs.select("doc_id", "lang", "source", "text").withColumns({"all_words": word_count(F.col("text")), "_text_hash": F.xxhash64("text")}).withColumn(
        "_key", F.coalesce("doc_id", "_text_hash"))
    places = (
        _packed(measured.select("_key", "all_words", "_text_hash")
                .select(F.col("_key").alias("doc_id"), F.row_number().over(repeats).alias("repeat"), "all_words"), longest, lengths)
        .groupBy(F.col("doc_id").alias("_key")).agg(F.collect_list(F.struct(
            "repeat", "piece", "first_word", "n_words", "sequence_id", "capacity", "offset")).alias("places"))
    )
    with_gaps = F.regexp_extract_all("text", F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    piece = F.array_join(F.slice(with_gaps, (F.col("place.first_word") + 1).cast("int"), F.greatest("place.n_words", F.lit(1))), "")
    return (
        measured.withColumn("repeat", F.row_number().over(repeats)).join(places, "_key")
        .withColumn("place", F.explode(F.filter("places", lambda p: p["repeat"] == F.col("repeat"))))
        .select("doc_id", "lang", "source", "place.piece", "place.first_word", "place.n_words", "place.sequence_id",
                "place.capacity", "place.offset",
                F.when(F.col("all_words") <= longest, F.col("text")).otherwise(piece).alias("text"))
    )
