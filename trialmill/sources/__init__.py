"""Readers and writers for Parquet tables, CSV, XML, JSON and JDBC, plus atomic publishing."""
