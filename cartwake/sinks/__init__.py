"""Atomic writers for keyed Parquet tables, CSV reports and relational tables."""
