"""Writers: Parquet and JSON Lines folders, catalog tables and exactly-once appends."""
