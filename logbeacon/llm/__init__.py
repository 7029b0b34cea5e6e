"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames, and the
query functions of ``(spark, data_dir)`` that apply it to a whole table.
"""
