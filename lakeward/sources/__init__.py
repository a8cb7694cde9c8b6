"""Readers: landed tables by name, and batch scans of CSV, multi-line JSON and mixed-schema Parquet folders."""
