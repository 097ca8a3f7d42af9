"""Column-level building blocks whose Spark defaults would silently give the wrong answer."""

from vulnlake.functions.numeric import exact_pearson, exact_stddev_samp, percent_of, round_half_even
from vulnlake.functions.binning import right_closed_bins
from vulnlake.functions.text import (
    MISSING_MARKERS,
    entry_key,
    null_if_missing,
    strip_edges,
)

__all__ = [
    "MISSING_MARKERS",
    "entry_key",
    "exact_pearson",
    "exact_stddev_samp",
    "null_if_missing",
    "percent_of",
    "right_closed_bins",
    "round_half_even",
    "strip_edges",
]
