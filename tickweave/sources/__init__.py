"""Readers: stored tables, broker topics, file streams and JSON array files."""

from tickweave.sources.tables import read_table

__all__ = ["read_table"]
