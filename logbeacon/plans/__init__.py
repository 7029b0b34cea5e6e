"""Runnable jobs over a data folder.

Each ``run_*`` function takes a SparkSession and the folder that holds the
tables (``request_logs.parquet``, ``log_messages.parquet``, ...), builds the
job's plan, and returns its result as a DataFrame.  Jobs that write tables
write them under ``spark.checkpoint.dir`` in a folder of their own and
return the table as read back.
"""
