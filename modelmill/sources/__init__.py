"""I/O for Parquet, CSV, JDBC, the catalog, run tracking and the model registry."""
