"""Reading the raw catalog and its companion tables, and persisting layers as snapshots."""
