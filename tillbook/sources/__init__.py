"""Data sources and sinks: Parquet directories, CSV feeds, JSON exports and the warehouse."""
