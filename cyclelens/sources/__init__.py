"""Schemas and I/O for tables, raw files and shared storage."""
