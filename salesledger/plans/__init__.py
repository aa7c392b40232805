"""Batch jobs that read inputs and write tables: the daily consolidation run, its audit,
lookup snapshots, date backfills and the current-orders merge."""
