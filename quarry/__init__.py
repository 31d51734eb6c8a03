"""quarry: turn raw API responses and nested JSON into clean, versioned tables on Spark.

The library is a set of DataFrame-to-DataFrame functions grouped by role:

* ``quarry.sources``   -- reading tables, HTTP fetching, staging, partitioned and GeoParquet sinks
* ``quarry.functions`` -- Column expressions: JSON bodies, GeoJSON bounds and WKB, tolerant numbers
* ``quarry.operators`` -- dedup, tiling, aggregates, data checks, catalog search, versioned tables
* ``quarry.plans``     -- end-to-end jobs (listing harvest, countries refresh, measurement series, ...)
* ``quarry.streaming`` -- the same jobs kept current from a stream of arriving rows

Every job is lazy Spark work; only small metadata (snapshot logs, run parameters) reaches the driver.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks, so executors run the
    same code as the driver even where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
