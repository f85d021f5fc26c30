"""Readers for the raw sources and the stored model."""

from starmart.sources.tables import SOURCE_SCHEMAS, SOURCE_TABLES, load_sources, read_source

__all__ = ["SOURCE_SCHEMAS", "SOURCE_TABLES", "load_sources", "read_source"]
