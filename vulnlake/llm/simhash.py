"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Every document gets a 64-bit fingerprint: a bit is set when it is set in over half of the hashes of
the document's four-word shingles. Documents whose fingerprints differ in at most four bits are
linked, and linked documents form groups.

Distinct fingerprints are searched, not documents, so a large group of copies costs one entry. Cut
into six parts, two fingerprints with at most four differing bits have two parts in common; each
fingerprint therefore goes to 15 shards, one for each pair of parts and their content. Every shard
builds a BK-tree, whose children are keyed by their distance to the parent, and follows only the
edges within the radius. A shard reports links that join its groups, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.steps import pair_tiles, stored
from vulnlake.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints that one task holds of a shard; larger shards are cut into tiles.
SHARD_ROWS = 2_000
_CHUNK = 1 << 16


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit integer; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK], strict=True)]
        as_bytes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(as_bytes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py() or b"", size) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fingerprint bigint")


class BKTree:
    """Fingerprints, each child keyed by its distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, fingerprint: int, number: int) -> None:
        node = (fingerprint, number, {})
        if self.root is None:
            self.root = node
            return
        at = self.root
        while True:
            children, distance = at[2], (at[0] ^ fingerprint).bit_count()
            if distance not in children:
                children[distance] = node
                return
            at = children[distance]

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        """Numbers of the fingerprints at most ``radius`` bits away."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            value, number, children = open_nodes.pop()
            distance = (value ^ fingerprint).bit_count()
            if distance <= radius:
                yield number
            for key in range(distance - radius, distance + radius + 1):
                if key in children:
                    open_nodes.append(children[key])


def shard_links(members: list[dict], same_block: bool, low: int, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the near fingerprints of a shard: one less than members of each group.

    In a tile of two blocks, the tree holds the ``low`` one and the other searches it.
    """
    parent = list(range(len(members)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    tree = BKTree()
    order = sorted(range(len(members)), key=lambda i: members[i]["block"] != low)
    for i in order:
        value = members[i]["bits"] & 0xFFFFFFFFFFFFFFFF
        if same_block or members[i]["block"] != low:
            for j in tree.within(value, radius):
                a, b = top(i), top(j)
                if a != b:
                    parent[a] = b
                    yield members[i]["node"], members[j]["node"]
        if same_block or members[i]["block"] == low:
            tree.add(value, i)


def _shards(bits: Column, radius: int) -> Column:
    """Keys of the shards of a fingerprint: every pair of ``radius + 2`` parts, with their content."""
    parts = radius + 2
    cuts = [round(64 * i / parts) for i in range(parts + 1)]
    part = [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*(
        F.struct(F.lit(n).alias("pair"), part[i].alias("first"), part[j].alias("second"))
        for n, (i, j) in enumerate(combinations(range(parts), 2))
    ))


def fingerprint_groups(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest id reachable by links of at most ``radius`` bits."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    placed = (
        distinct.select("node", F.col("fingerprint").alias("bits"), F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"))
        .select("node", "bits", "shard.*")
    )
    keys = ["pair", "first", "second"]
    tiles = (
        pair_tiles(placed, keys, F.col("node"), SHARD_ROWS)
        .groupBy(*keys, "tile_low", "tile_high").agg(F.collect_list(F.struct("node", "bits", "block")).alias("members"))
        .where(F.size("members") > 1).select("tile_low", "tile_high", "members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                pair
                for low, high, members in zip(*(batch.column(i) for i in range(3)), strict=True)
                for pair in shard_links(members.as_py(), low == high, low.as_py(), radius)
            ]
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["src", "dst"])

    links = stored(tiles.mapInArrow(link, "src bigint, dst bigint").distinct(), "fingerprint-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links)
    return distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("label", "node").alias("component_id")
    )


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Per document its fingerprint (16 hexadecimal digits), its group and whether it is the one to keep.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own included; the
    document with that id is kept. Null and empty texts have the fingerprint zero and are grouped
    like any other. Rows with a repeated ``doc_id`` stay repeated.
    """
    prints = stored(fingerprints(docs, size), "document-fingerprints")
    groups = fingerprint_groups(prints, radius)
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
