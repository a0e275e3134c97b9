"""Readers and writers: Parquet tables with explicit schemas, text formats and sinks."""

from tessera.sources.tables import SCHEMAS, read_table
