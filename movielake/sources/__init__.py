"""Reading and writing tables: CSV, JSON lines, Parquet, id lists and versioned snapshots."""
