"""Reading and writing: Parquet tables, headerless CSV files and streams."""
