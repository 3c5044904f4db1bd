"""Schemas, table readers, appendable tables and stream sources."""

from vitalflow.sources import schemas, tables

__all__ = ["schemas", "tables"]
