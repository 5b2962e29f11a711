"""Structured Streaming forms of the jobs: the same operators on streaming DataFrames."""
