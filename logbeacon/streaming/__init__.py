"""Structured Streaming pipelines.

Each ``start_*`` function builds one streaming query from a streaming
DataFrame and returns its ``StreamingQuery``.  Sinks are Parquet with a
checkpoint folder, so a stopped or failed query resumes from its saved
progress without losing or repeating rows.  ``trigger`` takes the keyword
arguments of ``DataStreamWriter.trigger`` (``{"availableNow": True}`` for
backfills and tests; a processing-time interval by default).
"""
