"""Readers and writers: stored tables, topic messages and their parsers."""
