"""Readers and writers for Parquet tables, CSV exports, the landing folder, the catalog and databases."""
