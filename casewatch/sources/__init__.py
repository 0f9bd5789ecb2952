"""Readers for the stored tables and for folders of landed extract files."""

from casewatch.sources.tables import RAW_FIELDS, read_table

__all__ = ["RAW_FIELDS", "read_table"]
