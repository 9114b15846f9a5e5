"""Readers and writers: table stores (Parquet or JDBC) and artifact file trees."""
