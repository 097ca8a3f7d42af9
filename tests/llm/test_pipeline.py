"""The pipeline from documents to packed sequences, and what its stages ask of documents and executors."""

import os
import random
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from vulnlake.llm import language

SOUNDS = {"aa": ["ka", "mo", "ti", "lu", "re"], "bb": ["sch", "ung", "ein", "ver", "ost"]}
INNER_NAMES = ["score", "lang_pred", "accepted", "size", "copies", "target", "fits", "places", "found", "doc", "kept", "_block", "shards"]


def prose(name, draw, words):
    return " ".join("".join(draw.choices(SOUNDS[name], k=3)) for _ in range(words))


def test_unknown_text_is_rejected_and_known_text_is_kept():
    draw = random.Random(1)
    names = [list(SOUNDS)[i % 2] for i in range(400)]
    texts = [prose(name, draw, draw.randrange(3, 60)) for name in names]
    model = language.train(texts[:300], names[:300])
    accepted = lambda text: model.predict(text)[2]
    assert sum(map(accepted, texts[300:])) >= 99
    assert accepted(prose("aa", draw, 40) + " " + prose("bb", draw, 40))

    def letters(first, last):
        return " ".join("".join(chr(draw.randrange(first, last)) for _ in range(draw.randrange(2, 9))) for _ in range(12))

    # Made-up strings of Latin, Greek, Cyrillic, Arabic, Hiragana and Chinese letters.
    for first, last in [(97, 123), (0x3B1, 0x3C9), (0x430, 0x450), (0x627, 0x63B), (0x3042, 0x3090), (0x4E00, 0x5E00)]:
        assert sum(accepted(letters(first, last)) for _ in range(50)) <= 5


def test_executors_need_no_copy_of_the_package(tmp_path):
    code = f"""
import sys
sys.path.insert(0, {str(Path(language.__file__).parents[2])!r})
from pyspark.sql import SparkSession
from vulnlake.llm import language
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "ka mo ti")], "doc_id long, text string")
print(language.identify(docs, language.train(["ka mo ti", "mo ka"] * 9, ["aa"] * 18)).collect()[0].lang_pred)
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=200, check=False)
    assert done.stdout.split()[-1:] == ["aa"], done.stderr[-2000:]


def test_pipeline_with_columns_named_like_its_own(documents, spark, tmp_path):
    draw = random.Random(3)
    names = [list(SOUNDS)[i % 2] for i in range(120)]
    texts = [prose(name, draw, draw.randrange(20, 90)) for name in names]
    texts[7] = texts[5]
    texts[9] += " mail ab@cd.ef"  # an invented address
    greek = " ".join("".join(chr(draw.randrange(0x3B1, 0x3C9)) for _ in range(5)) for _ in range(30))
    docs = documents([*texts, greek, None, ""], lang=[*names, None, "aa", None])
    docs = docs.withColumns({name: F.lit("mine") for name in INNER_NAMES})
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, "")
        assert stage.columns == docs.columns
        assert {tuple(r) for r in stage.select(*INNER_NAMES).distinct().collect()} == {("mine",) * len(INNER_NAMES)}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: r.text for r in packed}
    assert set(found) == set(range(120)) - {7}
    assert found[9] == texts[9].replace("ab@cd.ef", "<EMAIL>")
    assert all(found[i] == texts[i] for i in found if i != 9)
