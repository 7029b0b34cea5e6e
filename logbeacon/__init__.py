"""logbeacon: web access-log analytics on Spark.

The package turns raw request logs and log-topic messages into enriched,
scored and windowed tables, and answers traffic, error, session and latency
questions over them with DataFrame functions and Spark SQL.  Every job is a
plain Spark plan (scans, projections, aggregates, windows and Structured
Streaming queries), so it runs unchanged from a laptop to a large cluster.

Layout:

* ``functions``  column expressions (categories, time parsing, levels)
* ``sources``    table and topic readers, message parsers, writers
* ``operators``  DataFrame -> DataFrame building blocks (enrich, score, window)
* ``plans``      runnable jobs over a data folder, one per report or table
* ``streaming``  Structured Streaming pipelines with checkpointed sinks
"""

__version__ = "0.1.0"
