"""Words and word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are what stands between runs of ASCII white space.
_GAP = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column],
            made: Callable[[Column, Column], Column], kind: str, block: int = 512) -> Column:
    """``made(state, item)`` for every item in order; ``step(state, item)`` gives the state after it.

    Results have the type ``kind``. They gather in blocks, as appending to one long array would copy
    it for every item.
    """
    def gathered(state: Column, own: Column) -> Column:
        return F.aggregate(
            own, F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("out")),
            lambda done, item: F.struct(
                step(done["state"], item).alias("state"),
                F.concat(done["out"], F.array(made(done["state"], item))).alias("out")))

    def by_block(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(block))
        return F.aggregate(
            F.transform(starts, lambda first: F.slice(every, first, F.lit(block))),
            F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out")),
            lambda done, own: bind(gathered(done["state"], own), lambda new: F.struct(
                new["state"].alias("state"), F.concat(done["out"], F.array(new["out"])).alias("out"))),
            lambda done: F.flatten(done["out"]))

    return bind(items, by_block)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def shingle_hashes(tokens: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of every run of ``size`` words, repeats included.

    Fewer words give one shingle, the whole sequence; no words give none.
    """
    def runs(hashed: Column) -> Column:
        return F.transform(
            F.slice(hashed, F.lit(1), F.size(hashed) - (size - 1)),
            lambda first, i: F.xxhash64(first, *(F.get(hashed, i + k) for k in range(1, size))),
        )

    return bind(
        F.transform(tokens, lambda word: F.xxhash64(word)),
        lambda hashed: F.when(F.size(hashed) >= size, runs(hashed))
        .when(F.size(hashed) > 0, F.array(F.xxhash64(hashed)))
        .otherwise(F.array().cast("array<bigint>")),
    )
