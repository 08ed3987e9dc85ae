"""Validation checks for the outputs and data quality audits for the sources."""
