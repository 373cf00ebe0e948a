"""Readers for the raw tables, always with an explicit schema."""

from pressroom.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
