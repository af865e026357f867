"""Data sources and sinks: recorded tables, the queue and keyed Parquet tables."""
