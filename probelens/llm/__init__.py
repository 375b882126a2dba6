"""Operators for preparing text corpora: language, quality, duplicates, leaks, secrets, tokens."""
