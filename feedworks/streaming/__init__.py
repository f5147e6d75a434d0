"""Structured Streaming versions of the jobs.

Streams read completed files from a landing folder (the file source ignores bytes appended to
a file it has listed), keep their aggregates in Spark's checkpointed state store, and write
each micro-batch's changed rows to a Parquet folder. Offsets, state and the batch ids written
share one checkpoint, so a stopped job resumes without losing or double counting anything.
"""
