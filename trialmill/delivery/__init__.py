"""Exports for downstream consumers: a relational database, CSV, Parquet by year, and de-identified copies."""
