"""Readers and writers for input datasets, CSV files, stored tables, the catalog and databases."""
