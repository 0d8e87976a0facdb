"""Input readers for typed Parquet tables, CSV bar files and journal files."""
