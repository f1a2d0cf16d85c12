"""Readers and writers for input directories, the Parquet store and relational databases."""
