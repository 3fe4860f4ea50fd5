"""Readers for landing folders, file listings, Parquet footers and lake snapshots."""
