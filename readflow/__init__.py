"""readflow: Spark jobs for sequencing runs that are still in progress.

Chunk files are merged into cumulative per-sample snapshots, described in
metadata sheets, delivered to an analysis platform and tracked in a status
ledger; the platform's detection results become coverage-over-time series.
"""
