"""DataFrame -> DataFrame building blocks of the log jobs.

They work on batch and streaming DataFrames alike unless a docstring says
otherwise, and use only built-in Spark expressions, so every step stays in
the JVM inside whole-stage code generation.
"""
