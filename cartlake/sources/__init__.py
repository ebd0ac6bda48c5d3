"""Table readers and writers for Parquet, CSV, JDBC and shared scratch storage."""
