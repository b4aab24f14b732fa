"""Point-of-sale ingestion, incremental updates, document collections and analytics on Apache Spark."""

__version__ = "0.2.0"
