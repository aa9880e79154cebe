"""Reading and writing data: Parquet tables, text and delimited lines, JSON lines, views."""
