"""I/O for Parquet tables, CSV files, upsertable tables and the shared checkpoint directory."""
