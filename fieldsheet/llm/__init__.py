"""Preparation of language-model training data: filters, deduplication, mixing and output.

Every operator takes a DataFrame and column names, reads each row once or twice, and
returns a DataFrame. Nothing here is imported by the rest of the library.
"""
