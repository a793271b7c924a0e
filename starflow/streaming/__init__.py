"""Incremental processing: keyed Parquet tables, the layered refresh and live aggregates."""
