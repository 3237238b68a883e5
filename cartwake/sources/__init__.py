"""Readers for landed feeds, raw files, API pages and relational tables."""
