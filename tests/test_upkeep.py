"""Merging small files and replaying the topic, on tables that the tests wear out or damage."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from logbeacon.plans import jobs
from logbeacon.sources.tables import request_logs
from logbeacon.streaming.pipelines import enriched_messages

UTC = dt.timezone.utc


def same_rows(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_small_files_are_written_by_more_tasks_for_more_rows(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, label: f"{scratch}/{label}")
    jobs.run_compact_log_table(spark, small_dir)
    files = spark.read.load(f"{scratch}/compact/source").inputFiles()
    assert len({f.rsplit("/", 1)[1] for f in files}) > jobs.SMALL_FILES
    assert max(Counter(f.rsplit("/", 1)[0] for f in files).values()) <= jobs.SMALL_FILES
