"""Readers that load typed DataFrames from tables, files and documents stored in a column."""
