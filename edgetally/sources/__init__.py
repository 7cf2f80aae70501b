"""Readers and writers: parquet tables, text and CSV files, topics, relational
tables, wide-column cell stores and document indexes."""
