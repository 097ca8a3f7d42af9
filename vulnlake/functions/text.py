"""Text helpers: missing-value markers, edge stripping and the catalog's entry key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that a raw catalog load reads as missing. The match is exact and
# case-sensitive, so ' N/A' and 'Null' stay as text.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_EDGE_WHITESPACE = r"^\s+|\s+$"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MARKER_LIST = ", ".join(_sql_string(m) for m in MISSING_MARKERS)


def null_if_missing(col: Column | str) -> Column:
    """Null when the whole value is one of ``MISSING_MARKERS``, else the value unchanged.

    Given a column name, the test is built as one SQL expression, which keeps building a wide
    projection to a single call into the JVM per column.
    """
    if isinstance(col, str):
        name = "`" + col.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({_MARKER_LIST}) THEN CAST(NULL AS STRING) ELSE {name} END")
    return F.when(col.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(col)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def entry_key(cve_id: Column) -> Column:
    """The identity of a catalog entry across releases: the id, edge-stripped and upper-cased."""
    return F.upper(strip_edges(cve_id))
