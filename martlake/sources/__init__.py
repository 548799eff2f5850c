"""Reading and writing the lake's layers: CSV exports, Parquet folders, catalog tables."""
