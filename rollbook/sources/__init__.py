"""I/O for Parquet tables, text files, URLs and SQL databases."""
