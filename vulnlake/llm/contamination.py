"""Benchmark text in documents, found by the Wu-Manber search for many strings at once.

The strings are windows of ten words of the benchmark's items, and the search goes by words instead of
characters. It looks at the three words that end a window. A shift table tells how far the search can
leap because no benchmark window ends there; where one may end, the bucket of these three words has the
windows to compare.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored

WINDOW_WORDS = 10
BLOCK_WORDS = 3
#: Windows searched for in one pass over the documents; a larger benchmark takes more passes.
WINDOWS_PER_PASS = 250_000
#: Lower case for A to Z, a space for every other ASCII character that isn't a letter or digit.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

Words = tuple[bytes, ...]


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.translate(_PLAIN).split()


def windows(words: list[bytes], size: int = WINDOW_WORDS) -> list[Words]:
    """Every run of ``size`` words; fewer words are one window, none give none."""
    return [tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []


class WindowSearch:
    """Shift table and buckets for windows of one length."""

    def __init__(self, size: int) -> None:
        self.size, self.block = size, min(BLOCK_WORDS, size)
        self.shifts: dict[Words, int] = {}
        self.buckets: dict[Words, dict[Words, int]] = {}

    def add(self, window: Words, number: int) -> None:
        for end in range(self.block, self.size + 1):
            part, shift = window[end - self.block:end], self.size - end
            self.shifts[part] = min(shift, self.shifts.get(part, shift))
        self.buckets.setdefault(window[-self.block:], {})[window] = number

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """First word and number of every window that occurs in ``words``."""
        furthest, end = self.size - self.block + 1, self.size
        while end <= len(words):
            part = tuple(words[end - self.block:end])
            shift = self.shifts.get(part, furthest)
            if not shift:
                number = self.buckets[part].get(tuple(words[end - self.size:end]))
                if number is not None:
                    yield end - self.size, number
            end += shift or 1


def searches(found: Sequence[Words]) -> list[WindowSearch]:
    """One search for each length that the windows have."""
    by_size: dict[int, WindowSearch] = {}
    for number, window in enumerate(found):
        by_size.setdefault(len(window), WindowSearch(len(window))).add(window, number)
    return list(by_size.values())


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(window, items)``: every distinct window, its words joined by spaces, and the items that have it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, b" ".join(window)) for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                    for window in windows(plain_words(text))]
            items, found = zip(*rows, strict=True) if rows else ((), ())
            yield pa.record_batch([pa.array(items, pa.string()), pa.array(found, pa.binary())], ["item", "window"])

    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, "item string, window binary").groupBy("window").agg(F.collect_set("item").alias("items"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items: ``(doc_id, n_words, hits, items)``, one row per document.

    ``hits`` are the places of the words that lie in a window of some item, ``items`` the sorted ids, as
    strings, of the items with such windows. An item without an id gives hits only. A null or blank text
    has no words, so a document has no hits and an item no windows. Rows equal in id and text give one
    row. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).cast("binary"))
    found = stored(benchmark_windows(benchmark), "benchmark-windows")
    passes = max(1, -(-found.count() // WINDOWS_PER_PASS))

    def search(turn: int) -> DataFrame:
        table = found.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == turn).toArrow()
        sought = table.column("window").to_pylist(), table.column("items").to_pylist()

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_size = searches([tuple(window.split(b" ")) for window in sought[0]])
            for batch in batches:
                counts, hits, items = [], [], []
                for text in batch.column(2):
                    words = plain_words(text.as_py())
                    places: set[int] = set()
                    numbers: set[int] = set()
                    for one in by_size:
                        for start, number in one.find(words):
                            places.update(range(start, start + one.size))
                            numbers.add(number)
                    counts.append(len(words))
                    hits.append(sorted(places))
                    items.append(sorted({item for number in numbers for item in sought[1][number]}))
                yield pa.record_batch(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(items, pa.list_(pa.string()))], ["doc_id", "version", "n_words", "hits", "items"])

        return texts.mapInArrow(scan, "doc_id bigint, version bigint, n_words bigint, hits array<int>, items array<string>")

    return reduce(DataFrame.unionByName, map(search, range(passes))).groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        *(F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name) for name in ("hits", "items")),
    ).drop("version")
