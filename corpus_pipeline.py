"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the tables' folder, and
returns documents of the same columns; the last one returns packed texts. ``run`` writes every stage
to the cluster's shared folder, so a stage starts from a table, not from the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm import language, mixing, packing, personal_data, simhash
from vulnlake.llm.steps import stored
from vulnlake.llm.text import word_count


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; set the language where it is missing."""
    found = language.identify(docs, language.learn(docs, F.lit(True)))
    lang = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.where("accepted").select(*(lang if name == "lang" else F.col("doc")[name].alias(name) for name in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = simhash.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources have their target share of words."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("doc"))
    return mixing.drawn(mixing.mix(sized)).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the texts in training sequences."""
    return packing.packed_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data removal", hide_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
