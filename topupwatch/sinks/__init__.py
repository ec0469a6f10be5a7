"""Sinks for keyed tables backed by Parquet, a relational database or Redis."""
