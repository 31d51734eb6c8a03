"""Sources and sinks: tables, HTTP fetches, staging, partitioned Parquet and GeoParquet."""
