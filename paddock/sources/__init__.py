"""Readers and writers: landing CSV, curated Parquet, catalog tables and snapshot archives."""
