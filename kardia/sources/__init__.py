"""Readers and writers: the Parquet survey tables, the field catalog, raw CSV export
lines, and headed CSV reports."""

from kardia.sources.tables import read_table, Tables
from kardia.sources.catalog import Catalog, Field, load_catalog

__all__ = ["read_table", "Tables", "Catalog", "Field", "load_catalog"]
