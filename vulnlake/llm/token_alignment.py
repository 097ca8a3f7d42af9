"""Which tokens of two tokenizers cover the same bytes, and which of them go together corpus-wide.

Both tokenizations of a text end tokens at byte offsets. The shorter list of ends is looked up in the
longer one by galloping: from the last match on, steps double until they pass the end sought, and a
binary search settles the rest. Common ends cut the text into groups, the smallest stretches that both
tokenizers cover with whole tokens; the two tokens that end a group are linked.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored

#: How byte-level BPE cuts a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ends looked up together; the search for the last of them gallops.
RUN_ENDS = 256
#: Texts whose tokens are held at a time.
TEXTS_AT_ONCE = 250


def file_content(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def common_ends(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shared values in both sorted arrays, which end with the same value."""
    places, at = [], 0
    for start in range(0, len(shorter), RUN_ENDS):
        run, step = shorter[start:start + RUN_ENDS], RUN_ENDS
        while at + step < len(longer) and longer[at + step] < run[-1]:
            step *= 2
        places.append(at + np.searchsorted(longer[at:at + step + 1], run))
        at = places[-1][-1]
    found = np.concatenate(places)
    shared = np.flatnonzero(longer[found] == shorter)
    return shared, found[shared]


class TokenizerPair:
    """A byte-level BPE (A, ranks as base64 lines) and a sentencepiece model (B), from the files' contents."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)]
        self.lengths_a = np.zeros(max(known.values()) + 1, np.int64)
        self.lengths_a[list(known.values())] = list(map(len, known))
        self.lengths_b = np.array(list(map(len, self.bytes_b)), np.int64)
        # Tokens as they are written in groups: inside one, then at the end of one.
        names = [f"{i}{mark}" for tokens, marks in ((self.lengths_a, ",|"), (pieces, ",;")) for mark in marks for i in range(len(tokens))]
        written = np.array(names, "S")
        self.names = written.view(np.uint8).reshape(len(written), -1)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizations of a space and each text; empty if B's tokens don't spell it (A's always do)."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            text = " " + text
            if len(text) > 1 and b"".join(map(self.bytes_b.__getitem__, b)) == text.encode():
                yield np.array(self.a.encode_ordinary(text), np.int64), np.array(b, np.int64)
            else:
                yield np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, bytes, np.ndarray]:
        """Number of A's and B's tokens, the groups as text, and the links as ``a * size of B + b``."""
        if not len(a):
            return 0, 0, b"", a
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        if len(a) <= len(b):
            last_a, last_b = common_ends(ends_a, ends_b)
        else:
            last_b, last_a = common_ends(ends_b, ends_a)
        links = a[last_a] * len(self.lengths_b) + b[last_b]
        # Each group's A tokens are written first, then its B tokens; rank differences are the groups' sizes.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        a[last_a] += len(self.lengths_a)
        b[last_b] += len(self.lengths_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = a
        written[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = b + 2 * len(self.lengths_a)
        letters = self.names[written].ravel()
        return len(a), len(b), letters[letters > 0].tobytes()[:-1], links


def aligned_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` of every document.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group. ``links`` has a number for each
    pair of tokens that end together, one per group. Special tokens in a text are ordinary text. Null and
    empty texts, and texts that one of the tokenizers doesn't spell byte by byte, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(ranks, model)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                rows = [pair.align(*tokens) for tokens in pair.encode([text or "" for text in batch.column(1).to_pylist()])]
                n_a, n_b, groups, links = zip(*rows, strict=True)
                offsets = np.cumsum([0, *map(len, links)])
                numbers = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(links))
                counts = (pa.array(n, pa.int64()) for n in (n_a, n_b, np.diff(offsets)))
                yield pa.record_batch(
                    [batch.column(0), *counts, pa.array(groups, pa.binary()).cast(pa.string()), numbers],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")


def link_counts(aligned: DataFrame, tokens_b: int) -> DataFrame:
    """``(link, count, best)``: how often the corpus has each link, and whether B's token has no more frequent one.

    Two tokens that end together are one the end of the other, so there are no more different links than
    bytes in both vocabularies, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)), ["link", "n"])

    counts = aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("count"))
    most = counts.groupBy((F.col("link") % tokens_b).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(most, F.col("link") % tokens_b == F.col("b")).select(
        "link", "count", (F.col("count") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How well two tokenizers agree on every document, and on the links it has.

    ``docs`` has (doc_id, text); other columns are ignored. The folder (by default ``TOKENIZER_DIR`` of the
    environment) holds ``byte_bpe_50k.tiktoken`` (A) and ``piece_bpe_32k.model`` (B). Returns the token,
    group and link counts; ``n_best``, the links that are the corpus's most frequent ones of their B token,
    ties included; ``count_sum``, the corpus-wide counts of the document's links added up; and a digest
    of the groups, empty without tokens. Every row gives one row, repeated ones too. ``aligned_tokens``
    tells which texts have no tokens.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, model = (file_content(spark, f"{folder}/{name}") for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    tokens_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned_tokens(docs, ranks, model).withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    table = link_counts(aligned, tokens_b).orderBy("link").toArrow()
    shared = spark.sparkContext.broadcast(tuple(table.column(name).to_numpy() for name in ("link", "count", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            links, sizes = batch.column("links"), batch.column("n_groups").to_numpy()
            at = np.searchsorted(known, links.flatten().to_numpy())
            ends = np.cumsum(sizes)
            sums = (np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)]) for values in (best, counts))
            scores = [pa.array(total[ends] - total[ends - sizes]) for total in sums]
            kept = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.record_batch([*kept, *scores, batch.column("groups_sha256")], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.mapInArrow(score, ", ".join(f"{name} bigint" for name in names[:-1]) + ", groups_sha256 string")
