"""vulnlake: a Spark-native analytics engine for catalogs of known exploited vulnerabilities.

The catalog arrives as weekly releases of raw rows. vulnlake refines it in three layers
(bronze: raw snapshot, silver: one enriched table, gold: business aggregates) and answers
vendor, trend, ransomware, correlation, search, release-audit and reporting questions as
composable DataFrame functions built from Spark's own expressions.
"""

from datetime import date

DEFAULT_AS_OF = date(2026, 7, 1)

__all__ = ["DEFAULT_AS_OF"]
