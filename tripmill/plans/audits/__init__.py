"""Audits that reconcile row counts and amounts and report data quality issues in the raw data."""
