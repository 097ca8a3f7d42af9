"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The top bits of the hash choose one of 128 bins and the
largest value stays in each bin. An empty bin borrows from a filled one, the first in an order of all
bins that belongs to the empty bin and is the same for all documents, so equal shingle sets borrow
equally. Only the four low-order bits of each bin are stored, as one hexadecimal
digit. Two unrelated values agree in four bits one time in sixteen, which ``likeness`` corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.llm.text import bind, shingle_hashes, words

BINS = 128
_VALUE_BITS = 64 - 7
_VALUES = (1 << _VALUE_BITS) - 1
_STORED_BITS = 4
#: Most buckets that documents are dealt into by id; the table of their first ids is broadcast.
MAX_BUCKETS = 65_536
BUCKET_ROWS = 2_000


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _one_per_bin(hashes: Column) -> Column:
    """The largest hash of each bin, in a fixed order of bins; value zero where a bin has none.

    A marker of value zero per bin is sorted in with the hashes, so every bin has a last element:
    the one whose successor has other top bits.
    """
    markers = F.array(*(F.lit(_signed(b << _VALUE_BITS)) for b in range(BINS)))
    after_last = F.array(F.lit(_signed(BINS // 2 << _VALUE_BITS)))
    return bind(
        F.concat(F.sort_array(F.concat(hashes, markers)), after_last),
        lambda ordered: F.filter(
            ordered, lambda h, i: F.shiftrightunsigned(h.bitwiseXOR(F.get(ordered, i + 1)), _VALUE_BITS) != 0
        ),
    )


def _densified(bins: Column) -> Column:
    """Values per bin, an empty one's taken from the first filled bin in the empty bin's own order.

    An empty bin draws seven bits from its number and visits the bins in the order of their own top
    bits combined with the drawn ones by exclusive or, which is an order of all bins and doesn't
    depend on the document.
    """
    has_value = lambda h: h.bitwiseAND(F.lit(_VALUES)) != 0
    borrowed = lambda filled, i: bind(
        F.shiftleft(F.xxhash64(i), _VALUE_BITS),
        lambda drawn: F.array_min(F.transform(filled, lambda h: h.bitwiseXOR(drawn))),
    )
    return bind(
        F.filter(bins, has_value),
        lambda filled: F.transform(bins, lambda h, i: F.when(has_value(h), h).otherwise(borrowed(filled, i))),
    )


def fingerprint(text: Column) -> Column:
    """128 hexadecimal digits; the empty string for a text without words (or null)."""
    low_bits = F.lit((1 << _STORED_BITS) - 1)
    pack = lambda bins: F.lower(F.array_join(F.transform(bins, lambda h: F.hex(h.bitwiseAND(low_bits))), ""))
    return bind(
        shingle_hashes(words(F.lower(text))),
        lambda hashes: F.when(F.size(hashes) == 0, F.lit("")).otherwise(
            pack(bind(_one_per_bin(hashes), _densified))
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprinted texts, from 0 to 1.

    Two texts without words are alike (1); one with and one without words are not (0).
    """
    chance = 1.0 / (1 << _STORED_BITS)
    equal = bind(F.split(b, ""), lambda other: F.size(F.filter(F.split(a, ""), lambda d, i: d == other[i])))
    corrected = F.greatest(F.lit(0.0), (equal / F.lit(BINS) - chance) / (1 - chance))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(corrected)


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add to each row the ``columns`` of the row with the next higher id, as ``next_*``.

    The last row gets the first one's. Rows are dealt into buckets of neighbouring ids, so no task
    sees the whole order; each bucket also gets a copy of the row that opens the following bucket.
    Repeated ids follow one another in the order of ``columns``; null ids come first.
    """
    low, high, n = docs.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    buckets = max(1, min(MAX_BUCKETS, n // BUCKET_ROWS))
    width = max(1, ((high or 0) - (low or 0)) // buckets + 1)
    bucket = F.coalesce(F.floor((F.col(id_col) - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("bigint")
    placed = docs.withColumns({"_bucket": bucket, "_opens_next": F.lit(False)})

    order = Window.orderBy("_bucket")
    opening = (
        docs.select(bucket.alias("_bucket"), id_col).groupBy("_bucket").agg(F.min(id_col).alias("_first"))
        .select(
            F.col("_first"),
            F.coalesce(F.lag("_bucket").over(order), F.max("_bucket").over(Window.partitionBy())).alias("_before"),
        )
    )
    copies = (
        docs.join(F.broadcast(opening), F.col(id_col).eqNullSafe(F.col("_first")))
        .withColumns({"_bucket": F.col("_before"), "_opens_next": F.lit(True)}).drop("_first", "_before")
    )
    follows = Window.partitionBy("_bucket").orderBy("_opens_next", F.asc_nulls_first(id_col), *columns)
    return (
        placed.unionByName(copies)
        .withColumns({f"next_{c}": F.lead(c).over(follows) for c in columns})
        .where(~F.col("_opens_next")).drop("_bucket", "_opens_next")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How well fingerprints see an edit: each document against itself with its last quarter replaced.

    The last quarter of the characters gives way to as many (or all) opening characters of the next
    document by id. Returns per document its length, the edited text's SHA-256, both fingerprints and
    the likeness of its fingerprint to the edited text's and to the next document's. A null text
    counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    return (
        rows.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint",
                    "next_fingerprint")
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    )
