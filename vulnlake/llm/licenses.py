"""Licence notices in texts, by MinHash bands over overlapping windows.

Texts are read in windows of several lengths, each starting a quarter of its length after the last.
A notice belongs to the shortest length whose windows are sure to hold it whole somewhere. Windows and
notices are sketched by MinHash; a window retrieves the notices that agree with it in any band. The
window and its notice have at least ``least_overlap`` of their word runs in common, so that
``BANDS`` bands of one value miss fewer than one notice in a thousand. What is retrieved is verified:
at least 80 percent of the notice's runs of three words must stand in the window.

Only windows with a word that announces a licence are sketched. A notice has such words in more of
its runs than a match may lack, so no match is without one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.text import shingle_hashes

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
BANDS = 32
WINDOWS = (4, 8, 16, 32, 64, 128, 256)
#: Parts of words that announce a licence.
CUES = ("licen", "rights", "permi", "granted", "public", "distribut", "binary", "complian")

#: Notices by licence; several wordings of one licence are separate notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("LGPL", "the GNU Lesser General Public License"),
    ("AGPL", "the GNU Affero General Public License"),
    ("MPL-2.0", "the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "dedicated to the public domain"),
    ("proprietary", "All rights reserved"),
]


def announces(text: Column) -> Column:
    """Whether a lower-case text or word has a cue."""
    return reduce(lambda a, b: a | b, (text.contains(cue) for cue in CUES))


def notice_words(text: Column) -> Column:
    """Lower-case words and numbers; version numbers stay whole and punctuation goes."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0))


def window_for(words: int) -> int:
    """The shortest window length that holds ``words`` words whole at some start."""
    return next(w for w in WINDOWS if words <= w - w // 4 + 1)


def least_overlap(words: int) -> float:
    """Least similarity (Jaccard) of a notice that just matches and the window around it."""
    runs, around = words - SHINGLE_WORDS + 1, window_for(words) - SHINGLE_WORDS + 1
    return MIN_CONTAINMENT * runs / (around + (1 - MIN_CONTAINMENT) * runs)


def _sketch(runs: Column) -> Column:
    """One MinHash value for each band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, band))),
    )


def _banded(rows: DataFrame) -> DataFrame:
    sketched = rows.withColumn("runs", F.array_distinct(shingle_hashes(F.col("words"), SHINGLE_WORDS)))
    return sketched.drop("words").select("*", F.posexplode(_sketch(F.col("runs"))).alias("band", "value"))


def notices(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    rows = spark.createDataFrame([(i, *notice) for i, notice in enumerate(known)], "notice int, license string, text string")
    sized = rows.withColumn("words", notice_words(F.col("text")))
    size = F.size("words")
    window = F.coalesce(*(F.when(size <= w - w // 4 + 1, w) for w in WINDOWS))
    return _banded(sized.select("notice", "license", window.alias("window"), "words")).withColumnRenamed("runs", "notice_runs")


def license_matches(docs: DataFrame, known: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(doc_id, license, containment, first_word, window)`` of every licence found in a text.

    One row per document and licence, for the best and then the first window. Null and empty texts
    have none. Rows with the same ``doc_id`` count as one document.
    """
    wanted = notices(docs.sparkSession, known)
    lengths = sorted(r["window"] for r in wanted.select("window").distinct().collect())
    words = docs.where(announces(F.lower("text"))).select("doc_id", notice_words(F.col("text")).alias("all_words"))
    cues = F.filter(F.transform(F.col("all_words"), lambda w, i: F.when(announces(w), i)), lambda i: i.isNotNull())

    def starts(window: int) -> Column:
        step = window // 4
        around = lambda cue: F.transform(
            F.sequence(F.lit(0), F.lit(window // step - 1)), lambda k: (F.floor(cue / step) - k) * step)
        return F.transform(
            F.filter(F.array_distinct(F.flatten(F.transform("cues", around))), lambda s: s >= 0),
            lambda s: F.struct(F.lit(window).alias("window"), s.cast("int").alias("first_word")))

    windows = (
        words.withColumn("cues", cues)
        .select("doc_id", "all_words", F.explode(F.concat(*map(starts, lengths))).alias("at"))
        .select("doc_id", "at.*", F.slice("all_words", F.col("at.first_word") + 1, F.col("at.window")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
    )
    held = F.size(F.array_intersect("runs", "notice_runs")) / F.size("notice_runs")
    return (
        _banded(windows).join(F.broadcast(wanted), ["window", "band", "value"])
        .withColumn("containment", held).where(F.col("containment") >= MIN_CONTAINMENT)
        .groupBy("doc_id", "license")
        .agg(F.min(F.struct((-F.col("containment")).alias("lacking"), "first_word", "window")).alias("best"))
        .select("doc_id", "license", (-F.col("best.lacking")).alias("containment"), "best.first_word", "best.window")
    )
