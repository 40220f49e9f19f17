"""Discover, land and read the raw inputs, either Parquet tables or TSV dumps."""
