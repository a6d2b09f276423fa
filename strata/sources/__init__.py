"""Readers and declared schemas of the raw extracts."""

from strata.sources.readers import (bind_by_position, read_csv_source, read_named_source, read_source,
                                    read_sources, source_path)
from strata.sources.schemas import ALL_SOURCES, WAREHOUSE_SOURCES

__all__ = ["ALL_SOURCES", "WAREHOUSE_SOURCES", "bind_by_position", "read_csv_source", "read_named_source",
           "read_source", "read_sources", "source_path"]
