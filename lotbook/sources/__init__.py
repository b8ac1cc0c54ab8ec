"""Sources and sinks: Parquet table folders, JDBC, JSON API responses."""
