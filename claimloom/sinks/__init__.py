"""Writers for Parquet folders, CSV files and tables updated by key."""
