"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source has a target number of words. Its documents are dealt into blocks by a hash, which
permutes them; the source gives all its blocks as often as the target demands, then whole blocks
while they fit, then documents of the block that doesn't fit. While words are still missing, it goes
on with the blocks after that one, without the documents that are too long for what is missing. The
blocks that the sources give are exact quotas.
A tree splits them among output shards: at each node a multivariate hypergeometric draw decides how
many blocks of each source go left, so every shard holds a fair random share and none is used twice.
Within a shard, documents are ordered by a hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCS = 500
SHARD_WORDS = 10_000_000


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; a source stops at ``max_repeats`` times its own size.

    What a source can't take is shared by weight among the others, until none is above its limit.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    limit = max_repeats * np.array(sizes, float)
    full = limit <= 0
    while not full.all():
        free = sum(sizes) - limit[full].sum()
        share = weight / weight[~full].sum() * free
        above = ~full & (share > limit)
        if not above.any():
            return np.where(full, limit, share).tolist()
        full |= above
    return limit.tolist()


def split_quotas(quotas: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source for each shard; rows sum to nearly equal shards, columns to ``quotas``."""
    draw = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(own: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = own
            return
        middle = (first + last) // 2
        left = draw.multivariate_hypergeometric(
            own, round(int(own.sum()) * (middle - first) / (last - first)), method="marginals")
        split(left, first, middle)
        split(own - left, middle, last)

    split(quotas.astype(np.int64), 0, shards)
    return out


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of a block that fit what is left, in hashed order. Rows with one id count together."""
    left, chosen = float(rows["left"].iloc[0]), []
    same = rows.groupby("doc_id", as_index=False).agg({"order": "first", "size": "sum"})
    for doc_id, size in same.sort_values(["order", "doc_id"])[["doc_id", "size"]].itertuples(index=False):
        if size <= left:
            chosen.append((int(rows["_source"].iloc[0]), doc_id, size))
            left -= size
    return pd.DataFrame(chosen, columns=["_source", "_chosen", "words"])


def _last_turn(placed: DataFrame, missing: dict[int, float]) -> tuple[DataFrame, DataFrame]:
    """What sources give towards their ``missing`` words, beyond the turns that take all documents.

    Returns ``(_source, _block, fits)``, blocks that give every document of up to ``fits`` words, and
    ``(_chosen)``, further documents. One more document may follow where going over the target by it
    comes nearer than stopping short.
    """
    spark = placed.sparkSession
    chosen = spark.createDataFrame([], "_source int, _chosen bigint, words bigint")
    left, spans = dict(missing), []
    going = {source: 0 for source, words in left.items() if words >= 1}
    up_to = Window.partitionBy("_source").orderBy("_block")
    while going:
        now = spark.createDataFrame([(i, first, left[i]) for i, first in going.items()], "_source int, _first int, left double")
        fitting = placed.join(F.broadcast(now), "_source").where("_block >= _first and size <= left")
        ends = (
            fitting.groupBy("_source", "_block", "left").agg(F.sum("size").alias("words"))
            .withColumn("after", F.col("left") - F.sum("words").over(up_to)).groupBy("_source")
            .agg(F.min(F.when(F.col("after") < 0, F.struct("_block", (F.col("after") + F.col("words")).alias("left")))).alias("cut"),
                 F.min(F.when(F.col("after") >= 0, F.col("after"))).alias("after")).collect()
        )
        cuts = {r["_source"]: r["cut"] for r in ends if r["cut"]}
        spans += [(r["_source"], going[r["_source"]], r["cut"]["_block"] - 1 if r["cut"] else None, left[r["_source"]]) for r in ends]
        left |= {r["_source"]: r["cut"]["left"] if r["cut"] else r["after"] for r in ends}
        going = {}
        if cuts:
            cut = spark.createDataFrame([(i, c["_block"], c["left"]) for i, c in cuts.items()], "_source int, _block int, left double")
            filled = stored(
                placed.join(F.broadcast(cut), ["_source", "_block"]).where("size <= left")
                .select("_source", F.col("doc_id").cast("bigint").alias("doc_id"), "size", "left", F.col("_order").alias("order"))
                .groupBy("_source").applyInPandas(_fill, chosen.schema), "mix-last-documents")
            for r in filled.groupBy("_source").agg(F.sum("words").alias("words")).collect():
                left[r["_source"]] -= r["words"]
            chosen = chosen.unionByName(filled)
            going = {i: c["_block"] + 1 for i, c in cuts.items() if left[i] >= 1}
    ranges = spark.createDataFrame(spans, "_source int, first int, last int, fits double")
    blocks = stored(
        placed.select("_source", "_block").distinct().join(F.broadcast(ranges), "_source")
        .where("_block >= first and (last is null or _block <= last)")
        .groupBy("_source", "_block").agg(F.max("fits").alias("fits")), "mix-last-blocks")
    short = spark.createDataFrame(list(left.items()), "_source int, left double")
    one_more = (
        placed.join(F.broadcast(short), "_source").where("size < 2 * left").join(blocks, ["_source", "_block"], "left")
        .where("fits is null or size > fits").join(chosen.select("_chosen"), F.col("doc_id") == F.col("_chosen"), "left_anti")
        .groupBy("_source").agg(F.min(F.struct("size", "doc_id"))["doc_id"].cast("bigint").alias("_chosen"))
    )
    return blocks, stored(chosen.select("_chosen").unionByName(one_more.select("_chosen")).distinct(), "mix-chosen")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to each row of ``(doc_id, source, size, ...)`` what the mix takes of it.

    Adds ``source_size`` and ``target`` (words), ``copies`` (times the document is taken) and
    ``shards``, the output shard of each copy. A null source is a source of its own, the last one.
    Documents without words are taken with their block. Repeated rows are taken alike.
    """
    spark = docs.sparkSession
    # The plan needs sizes only; written first, they aren't counted anew from the texts at each step.
    sizes = stored(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")), "mix-sizes")
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")).collect()
    )
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    if not sources:
        return docs.selectExpr("*", "size source_size", "double(0) target", "0 copies", "array(0) shards")
    wanted = targets([r["words"] for r in sources], weights, max_repeats)
    # Written first, the small tables have a known size, and Spark needn't shuffle the texts to join them.
    plan = stored(spark.createDataFrame(
        [(r["source"], i, r["words"], t, int(t // r["words"]) if r["words"] else 0, -(-r["docs"] // BLOCK_DOCS))
         for i, (r, t) in enumerate(zip(sources, wanted, strict=True))],
        "_name string, _source int, source_size bigint, target double, _passes int, _blocks int"), "mix-sources")

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (
            rows.join(plan, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
            .withColumn("_order", F.xxhash64("doc_id", F.lit("mix")))
            .withColumn("_block", F.pmod("_order", "_blocks").cast("int"))
        )

    placed = in_blocks(sizes)

    missing = {i: t - r["words"] * int(t // r["words"]) if r["words"] else 0.0 for i, (r, t) in enumerate(zip(sources, wanted, strict=True))}
    partly, last = _last_turn(placed, missing)
    in_last_turn = (F.coalesce("size", F.lit(0)) <= F.coalesce("fits", F.lit(-1.0))) | F.col("_chosen").isNotNull()
    # A block of which the last turn takes less than half isn't dealt in that turn; its few documents are spread by a hash.
    blocks = (
        placed.join(partly, ["_source", "_block"], "left").join(last, F.col("doc_id") == F.col("_chosen"), "left")
        .groupBy("_source", "_block", "_passes", "fits")
        .agg(F.sum("size").alias("words"), F.sum(F.when(in_last_turn, F.col("size")).otherwise(0)).alias("taken"))
        .withColumn("dealt", (F.col("taken") > 0) & (2 * F.col("taken") >= F.col("words")))
    )
    given = stored(blocks.select(
        "_source", "_block", "_passes", "fits", (F.col("_passes") + F.col("dealt").cast("int")).alias("times"),
        F.row_number().over(Window.partitionBy("_source").orderBy(F.desc("dealt"), "_block")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("_source")).alias("n")), "mix-given")
    quotas = {r["_source"]: r["times"] for r in given.groupBy("_source").agg(F.sum("times").alias("times")).collect()}
    shards = max(1, round(sum(wanted) / SHARD_WORDS))
    split = split_quotas(np.array([quotas.get(i, 0) for i in range(len(sources))]), shards)
    ends = split.cumsum(axis=0)
    ranges = spark.createDataFrame(
        [(s, shard, int(ends[shard, s] - split[shard, s]), int(ends[shard, s]) - 1)
         for shard in range(shards) for s in range(len(sources)) if split[shard, s]],
        "_source int, shard int, first bigint, last bigint",
    ).select("_source", "shard", F.explode(F.sequence("first", "last")).alias("unit"))
    units = (
        given.select("_source", "_block", "rank", "n", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("turn"))
        .where("turn > 0").select("_source", "_block", "turn", ((F.col("turn") - 1) * F.col("n") + F.col("rank") - 1).alias("unit"))
    )
    homes = (
        units.join(ranges, ["_source", "unit"]).groupBy("_source", "_block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("_homes"))
    )
    decided = stored(given.select("_source", "_block", "fits").join(homes, ["_source", "_block"], "left"), "mix-blocks")
    spread = F.array(F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int"))
    return (
        in_blocks(docs).join(decided, ["_source", "_block"])
        .join(last, F.col("doc_id") == F.col("_chosen"), "left")
        .withColumn("copies", (F.col("_passes") + in_last_turn.cast("int")).cast("int"))
        .withColumn("shards", F.slice(F.concat(F.coalesce("_homes", F.array().cast("array<int>")), spread), F.lit(1), F.col("copies")))
        .select(*docs.columns, "source_size", "target", "copies", "shards")
    )


def drawn(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, dealt into its shard and shuffled within it."""
    return (
        mixed.withColumn("shard", F.explode("shards"))
        .repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "shard"))
    )
