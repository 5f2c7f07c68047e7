"""Ingest published monthly files into raw tables and profile their data quality."""
