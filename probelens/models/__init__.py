"""Occupancy models: feature preparation, the exact seeded split, fits and metrics."""
