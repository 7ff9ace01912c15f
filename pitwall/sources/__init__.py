"""Typed readers for the raw archive: Parquet tables, dated file drops, external tables."""
