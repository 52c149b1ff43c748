"""Structured Streaming jobs: continuous bronze ingest and continuously updated reports.

Progress lives in a checkpoint folder, so a stopped job resumes where it
left off with no lost or repeated input.
"""
