"""Declared schemas, table readers and writers."""

from ridesnap.sources.schemas import SCHEMAS, schema_of
from ridesnap.sources.tables import read_table

__all__ = ["SCHEMAS", "schema_of", "read_table"]
