"""How filters overlap: what each of them removes alone, after others, and in every order.

Each filter has the sorted ids of the documents that fail it, one list per part of the corpus and range
of ids. In every range, unions of lists and what a list holds beyond a union are found by galloping
merges, which leap over runs of ids. Only their sizes leave the range; summed over all ranges they give
every order of the filters, so no order needs a pass of its own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored

#: Ids in a range; a range of one part is the most that a task holds at a time.
RANGE_BITS = 12
TEXT_FILTERS = ("A", "B", "C", "D")
COPY_FILTER = "E"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def failed_filters(text: bytes) -> str:
    """Letters of the filters that a UTF-8 text fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3 percent of the characters are
    capitals from A to Z. D: holds one of ``#$%&*|``. Words stand between ASCII white space.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _UPPER))
    characters = len(text.translate(None, _CONTINUED))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return "".join(letter for letter, fails in zip(TEXT_FILTERS, failed, strict=True) if fails)


def gallop(ids: list[int], value: int, at: int) -> int:
    """First place from ``at`` on whose id isn't below ``value``: steps that double, then a binary search."""
    step = 1
    while at + step < len(ids) and ids[at + step] < value:
        step *= 2
    return bisect_left(ids, value, at + step // 2, min(at + step + 1, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """Merge of sorted lists without repeats; runs that lie before all other lists are copied whole."""
    rest = [(ids, 0) for ids in lists if ids]
    merged: list[int] = []
    while len(rest) > 1:
        rest.sort(key=lambda entry: entry[0][entry[1]])
        (ids, at), (others, other_at) = rest[:2]
        following = others[other_at]
        end = gallop(ids, following, at)
        merged += ids[at:end]
        end += end < len(ids) and ids[end] == following
        rest[0] = (ids, end)
        if end == len(ids):
            del rest[0]
    for ids, at in rest:
        merged += ids[at:]
    return merged


def divided(ids: list[int], others: list[int]) -> tuple[list[int], list[int]]:
    """The ids that ``others`` hold too, and those that they don't; both lists are sorted."""
    shared: list[int] = []
    own: list[int] = []
    at = place = 0
    while at < len(ids) and place < len(others):
        place = gallop(others, ids[at], place)
        if place == len(others):
            break
        end = gallop(ids, others[place], at)
        own += ids[at:end]
        if end < len(ids) and ids[end] == others[place]:
            shared.append(ids[end])
            end += 1
        at = end
    return shared, own + ids[at:]


def id_range(doc_id: Column) -> Column:
    return F.shiftright(doc_id, RANGE_BITS)


def posting_lists(failures: DataFrame, documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Per part and id range: a sorted list of ids for each filter, and the number of documents.

    ``documents`` has (doc_id, part), ``failures`` (doc_id, part, filter).
    """
    rows = documents.select("doc_id", "part", F.lit("").alias("filter")).unionByName(
        failures.select("doc_id", "part", "filter"))
    lists = {name: F.sort_array(F.collect_set(F.when(F.col("filter") == name, F.col("doc_id")))) for name in ("", *filters)}
    return rows.groupBy("part", id_range(F.col("doc_id")).alias("id_range")).agg(
        F.size(lists.pop("")).cast("bigint").alias("documents"), *(ids.alias(f"fails_{name}") for name, ids in lists.items()))


def removals(lists: DataFrame, marked: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Documents that a filter removes after others, whichever order these have.

    ``marked`` has sorted lists ``good`` and ``toxic`` per ``id_range``. Returns ``(part, filter, earlier,
    documents, removed, good_lost, toxic_lost)``, where ``earlier`` names the filters before it, sorted.
    """
    names = sorted(filters)
    before = [earlier for size in range(len(names)) for earlier in combinations(names, size)]
    columns = ["part", "documents", "good", "toxic", *(f"fails_{name}" for name in names)]

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str, str], list[int]] = {}
            for row in batch.to_pylist():
                good, toxic = row["good"] or [], row["toxic"] or []
                for earlier in before:
                    gone = union([row[f"fails_{name}"] for name in earlier])
                    for name in names:
                        if name in earlier:
                            continue
                        removed = divided(row[f"fails_{name}"], gone)[1]
                        lost = (row["documents"], len(removed), *(len(divided(removed, ids)[0]) for ids in (good, toxic)))
                        total = found.setdefault((row["part"], name, "".join(earlier)), [0] * 4)
                        total[:] = map(sum, zip(total, lost, strict=True))
            rows = [(*key, *total) for key, total in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(kept.names, row, strict=True)) for row in rows], kept)

    texts, counts = ("part", "filter", "earlier"), ("documents", "removed", "good_lost", "toxic_lost")
    kept = pa.schema([(name, pa.string()) for name in texts] + [(name, pa.int64()) for name in counts])
    schema = ", ".join([f"{name} string" for name in texts] + [f"{name} bigint" for name in counts])
    return (
        lists.join(marked, "id_range", "left").select(*columns).mapInArrow(sizes, schema)
        .groupBy(*texts).agg(*(F.sum(name).alias(name) for name in counts))
    )


def every_order(removed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the sizes that ``removals`` gives."""
    names = sorted(filters)
    steps = [
        ("".join(order), step + 1, name, "".join(sorted(order[:step])))
        for order in permutations(names) for step, name in enumerate(order)
    ]
    orders = removed.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier string")
    whole = removed.groupBy("part", "filter").agg(
        F.max(F.when(F.col("earlier") == "", F.col("removed"))).alias("fails"),
        F.max(F.when(F.length("earlier") == len(names) - 1, F.col("removed"))).alias("unique_fails"),
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return removed.join(F.broadcast(orders), ["filter", "earlier"]).join(whole, ["part", "filter"]).select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
        "filter",
    )


def later_copies(texts: DataFrame) -> DataFrame:
    """``(doc_id, part)`` of documents whose text a smaller id has too, from ``(doc_id, part, digest)``.

    Copies are gathered by id range first, so a text that a third of the corpus repeats is spread.
    """
    groups = texts.groupBy("digest", "part", id_range(F.col("doc_id")).alias("id_range")).agg(
        F.collect_set("doc_id").alias("ids"))
    repeated = groups.groupBy("digest").agg(
        F.min(F.array_min("ids")).alias("first"), F.max(F.array_max("ids")).alias("last")).where("first < last")
    return groups.join(repeated.select("digest", "first"), "digest").select(
        F.explode(F.filter("ids", lambda doc_id: doc_id > F.col("first"))).alias("doc_id"), "part")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five text filters remove, per language and in every order.

    ``docs`` has (doc_id, text, lang), ``labels`` (doc_id, quality, toxic); other columns are ignored. E
    fails texts that a smaller id has too; ``failed_filters`` tells the others. Returns, per part (a
    language; null counts as the empty string), order and step: documents kept and removed, those that
    fail the filter but were gone already, those that fail no other filter, removed documents labelled
    good or toxic, and the filter's removals summed over all orders. A null text is empty. Rows without
    ``doc_id`` are left out. Rows that repeat an id in one part count as one document, which fails what
    any of them fails. No documents give no rows.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(failed_filters(text), hashlib.blake2b(text, digest_size=16).digest())
                     for text in (value.as_py() for value in batch.column(2))]
            failed, digests = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(failed, pa.string()), pa.array(digests, pa.binary())],
                                  ["doc_id", "part", "failed", "digest"])

    checked = stored(texts.mapInArrow(check, "doc_id bigint, part string, failed string, digest binary"), "checked-texts")
    filters = (*TEXT_FILTERS, COPY_FILTER)
    failures = checked.where("failed <> ''").select("doc_id", "part", F.explode(F.split("failed", "")).alias("filter")).unionByName(
        later_copies(checked).withColumn("filter", F.lit(COPY_FILTER)))
    marked = labels.where("doc_id is not null").groupBy(id_range(F.col("doc_id").cast("bigint")).alias("id_range")).agg(*(
        F.sort_array(F.collect_set(F.when(F.col(column) == 1, F.col("doc_id").cast("bigint")))).alias(name)
        for name, column in (("good", "quality"), ("toxic", "toxic"))))
    return every_order(stored(removals(posting_lists(failures, checked, filters), marked, filters), "filter-removals"), filters)
