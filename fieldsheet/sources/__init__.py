"""Readers and writers for the job inputs: parquet tables, headed CSV, text files."""

from fieldsheet.sources.csv import read_csv_text, write_csv
from fieldsheet.sources.tables import read_table
from fieldsheet.sources.text import body_lines, bodies_to_lines, read_lines

__all__ = ["read_csv_text", "write_csv", "read_table", "body_lines", "bodies_to_lines", "read_lines"]
