"""Readers for the depot tables and the server call log."""

from quayside.sources.tables import read_table, distinct_by_id, copies_once, TABLES

__all__ = ["read_table", "distinct_by_id", "copies_once", "TABLES"]
