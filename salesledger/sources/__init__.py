"""Readers: Parquet input tables, headed CSV daily files and JDBC lookup tables."""
