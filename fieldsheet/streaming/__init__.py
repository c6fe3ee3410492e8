"""Structured Streaming versions of the counting and scoring jobs.

Each job reads files as they arrive in a directory, keeps its state in a checkpoint
directory (so a stopped job resumes without losing or double-counting rows), and
publishes results after every micro-batch.
"""
