"""Readers and writers for source tables, CSV files, landed lines and saved results."""
