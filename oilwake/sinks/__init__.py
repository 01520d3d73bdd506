"""Output sinks: keyed Parquet tables and CSV reports."""
