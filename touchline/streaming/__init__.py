"""Structured Streaming jobs that process incoming pages, files and staged rows.

Each job takes a streaming DataFrame and an output location and returns a writer, so the caller chooses
the trigger. The checkpoint is stored under that location, so a job restarted there resumes from it.

Scrapes can arrive months late and must still be processed, so no job uses a watermark and state is never
evicted. Small aggregates are kept in Spark's state store. State that grows with the row count is kept in
the output tables, where executors need not hold it and skewed keys can be split.
"""
