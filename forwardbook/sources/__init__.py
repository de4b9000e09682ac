"""Data sources and storage: tenant extracts and the Parquet store."""
