"""Whole jobs over a folder of probe tables."""
