"""storelens: Spark-native analytics for multi-label store catalogs.

The library cleans raw catalog exports (text records crawled from an app
store) into a typed catalog, derives ownership, satisfaction and retention
metrics, ranks labels by supply and by estimated sales, draws repeatable
per-label samples and segments items into reception profiles and retention
quadrants.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.

Layout:

* ``functions``  column expressions (dates, numbers, labels, ratios, profiles)
* ``operators``  table operators (cleaning, label rankings, cohorts, sampling,
  quantiles, latest-record tables, threshold sweeps, statistics, clustering)
* ``sources``    scans and sinks (export tables, CSV export files, Parquet)
* ``plans``      whole jobs that read a folder of export tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
