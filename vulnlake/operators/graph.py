"""Weakness families: connected components of weakness ids listed together on an entry.

Each row links its tokens to the row's smallest token (a star, not every pair), which keeps
the same connectivity with one edge per token. Distinct edges form a small graph (one node
per weakness id), on which pointers to ever smaller nodes are followed until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.functions import strip_edges
from vulnlake.operators.features import cwe_tokens
from vulnlake.sources.storage import shared_root


def listed_cwes() -> Column:
    """The non-empty weakness tokens of a row."""
    return F.filter(
        F.transform(cwe_tokens(F.col("cwe_list")), strip_edges), lambda t: t.isNotNull() & (F.length(t) > 0)
    )


def cwe_edges(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and star edges (token, smallest token of the same row)."""
    rows = silver.select(listed_cwes().alias("t")).where(F.size("t") > 0)
    pairs = rows.select(F.explode("t").alias("src"), F.array_min("t").alias("dst"))
    nodes = pairs.select(F.col("src").alias("node")).distinct()
    edges = pairs.where(F.col("src") != F.col("dst")).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node of the node's component.

    Every node keeps a pointer to a smaller node of its component and that node's own pointer.
    Each round a node adopts the smallest pointer seen among its neighbours, hands it on to the
    node it pointed to, and skips ahead to its pointer's pointer, so a chain of n nodes needs
    about log n rounds. Offers are pre-aggregated before each join, so a hub costs one row per
    task. Every round is checkpointed to the cluster's shared folder: lineage stays one round
    deep and a lost executor repeats the current round only.
    """
    shared_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where("src <> dst").checkpoint()
    state = nodes.select("node", F.col("node").alias("label"), F.col("node").alias("next")).checkpoint()
    while True:
        offers = (
            both.join(state.select(F.col("node").alias("dst"), "next"), "dst")
            .groupBy(F.col("src").alias("node")).agg(F.min("next").alias("offer"))
        )
        seen = state.join(offers, "node", "left")
        handed = (
            seen.where("offer < label").groupBy(F.col("label").alias("node")).agg(F.min("offer").alias("handed"))
        )
        hooked = seen.join(handed, "node", "left").select(
            "node", F.least("label", "next", "offer", "handed").alias("label"), F.col("label").alias("before"),
            F.col("next").alias("next_before"),
        )
        pointers = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = hooked.join(pointers, "label").select(
            "node", "label", "next",
            ((F.col("label") != F.col("before")) | (F.col("next") != F.col("next_before"))).alias("changed"),
        ).checkpoint()
        state = moved.select("node", "label", "next")
        if moved.where("changed").isEmpty():
            return state.select("node", "label")


def cwe_cooccurrence_components(silver: DataFrame) -> DataFrame:
    """Per weakness token: its family (smallest token of its component) and the family's size."""
    nodes, edges = cwe_edges(silver)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("cwe"), F.col("label").alias("family"), F.col("family_size").cast("bigint")
    )


def cwe_family_trend(silver: DataFrame) -> DataFrame:
    """Rows per weakness family and year added; a row counts once, however many ids it lists."""
    by_token = (
        silver.select(F.array_min(listed_cwes()).alias("node"), "year_added").where(F.col("node").isNotNull())
        .groupBy("node", "year_added").agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        by_token.join(connected_components(*cwe_edges(silver)), "node")
        .groupBy(F.col("label").alias("family"), F.col("year_added").cast("int").alias("year_added"))
        .agg(F.sum("rows").alias("count"))
    )
