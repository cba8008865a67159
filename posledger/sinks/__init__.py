"""Writers: fixed-width extracts, CSV and Parquet layers, catalog tables."""
