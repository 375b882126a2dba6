"""Structured Streaming jobs: continuous cleaning and continuously maintained tables."""
