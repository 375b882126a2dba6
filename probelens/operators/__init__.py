"""DataFrame -> DataFrame steps of the probe jobs."""
