"""Readers and writers for Parquet tables, folders of JSON files and relational databases."""
