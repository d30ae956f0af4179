"""Readers and writers: raw Parquet sources, delimited text, XML,
workbooks, JDBC, and staging / warehouse tables."""

from cellarstar.sources.raw import RAW_DDL, RAW_TABLES, Sources, raw_schema

__all__ = ["RAW_DDL", "RAW_TABLES", "Sources", "raw_schema"]
