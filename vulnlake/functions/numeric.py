"""Numeric helpers: half-even rounding, percentages and a correlation that never divides by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Scale, round half to even, and scale back, as NumPy's ``round`` does.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal expansion, so both differ
    from the scaled-rint rule on many ratios (5 of 16 is 31.25 percent, reported as 31.2).
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent_of(part: Column, total: Column, places: int | None = 1) -> Column:
    """``part / total * 100`` in that order, null when ``total`` is zero or null."""
    value = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return value if places is None else round_half_even(value, places)


def exact_pearson(a: Column, b: Column, weight: Column, scale: int = 1) -> Column:
    """Pearson correlation of weighted pairs without a null; null for a constant side.

    For values with at most ``scale`` decimals. The sums are exact decimals, so the result doesn't depend on
    how rows are partitioned, and equal columns correlate alike with every other and by 1 with each other.
    """
    a, b = (value.cast(f"decimal(12,{scale})") for value in (a, b))
    weight = F.when(a.isNotNull() & b.isNotNull(), weight).cast("decimal(20,0)")

    def comoment(x: Column, y: Column) -> Column:
        exact = F.sum(weight) * F.sum((x * y) * weight) - F.sum(x * weight) * F.sum(y * weight)
        return exact.cast("double")

    return F.try_divide(comoment(a, b), F.sqrt(comoment(a, a) * comoment(b, b)))


def exact_stddev_samp(col: Column | str, scale: int = 1) -> Column:
    """Sample standard deviation from exact decimal sums, for values with at most ``scale`` decimals.

    ``stddev_samp`` merges floating-point moments in partition order, so a deviation that is
    exactly on a rounding boundary (1.625 for sixteen scores) can land either side of it. Here
    the count, sum and sum of squares are exact decimals, the variance's numerator
    ``n * sum(x^2) - sum(x)^2`` is exact, and only the final division and square root round.
    Null for fewer than two values.
    """
    c = F.col(col) if isinstance(col, str) else col
    x = c.cast(f"decimal(20,{scale})")
    return stddev_from_sums(F.count(x), F.sum(x), F.sum(x * x))


def stddev_from_sums(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation of ``n`` values from their decimal sum and sum of squares."""
    numerator = (n.cast("decimal(20,0)") * squares - total * total).cast("double")
    # As doubles: the product of two large counts doesn't fit a 64-bit integer.
    denominator = n.cast("double") * (n.cast("double") - F.lit(1.0))
    return F.when(n >= 2, F.sqrt(F.greatest(numerator, F.lit(0.0)) / denominator))
