"""Readers for the catalog tables."""

from kinoflow.sources.tables import read_table

__all__ = ["read_table"]
