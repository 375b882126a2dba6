"""Readers for the probe tables and capture CSV files, and the CSV export writer."""
