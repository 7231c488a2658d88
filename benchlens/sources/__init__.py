"""Scans of benchmark inputs: the project tables, run folders and CSV files."""
