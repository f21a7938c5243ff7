"""Readers and writers at the edges of the pipeline: landing tables, CSV, Parquet, catalog tables, JDBC."""
