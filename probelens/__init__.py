"""probelens: room-occupancy analytics over Wi-Fi probe-request captures, on Spark.

The package turns raw probe-request rows (one row per captured frame) into cleaned,
fingerprinted tables, time-bucketed occupancy features, device and sensor reports, and
MLlib occupancy models. Every job is a composition of DataFrame operations so that
Catalyst and adaptive execution plan it for the cluster it runs on.

Subpackages:

- ``functions``: column expressions (capture-time parsing, device fingerprints).
- ``sources``: readers for the probe tables and the semicolon-separated capture CSVs,
  and the CSV export writer.
- ``operators``: DataFrame -> DataFrame steps (cleaning, buckets, distributions,
  device and quality reports, approximate summaries).
- ``models``: feature preparation, the exact seeded split, the linear and forest
  occupancy models and their metrics.
- ``plans``: whole jobs (export, training, scoring, incremental table maintenance).
- ``streaming``: Structured Streaming versions of cleaning and the feature tables.
"""

__version__ = "0.1.0"
