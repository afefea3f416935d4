"""Merging keyword batches out of order, again after a stop, and with another bucket count."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.incremental import keywords
from clicktrail.schemas import schema
from clicktrail.session import fresh_folder


def occurrences(spark, n):
    """``n`` made-up occurrences of one keyword."""
    row = {"searchId": "s", "keyword": "spark", "datetime": dt.datetime(2025, 3, 3)}
    fields = schema("search_keywords")
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields)] * n, fields)


def total(table):
    return [r.total_occurrences for r in table.collect()]


def test_late_batches_count(spark):
    path = fresh_folder(spark, "keywords")
    keywords.initialize_keywords_summary(spark, path, occurrences(spark, 1))
    keywords.merge_keywords_summary(spark, path, occurrences(spark, 10), batch_id=2)
    assert total(keywords.merge_keywords_summary(spark, path, occurrences(spark, 100), batch_id=1)) == [111]
    assert total(keywords.merge_keywords_summary(spark, path, occurrences(spark, 10), batch_id=2)) == [111]


def test_a_stopped_batch_comes_first_and_counts_once(spark, monkeypatch):
    path = fresh_folder(spark, "keywords")
    keywords.initialize_keywords_summary(spark, path, occurrences(spark, 1))
    with monkeypatch.context() as stopped:
        stopped.setattr(keywords, "mark_applied", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keywords.merge_keywords_summary(spark, path, occurrences(spark, 10), batch_id=1)
    with pytest.raises(ValueError, match="run it again"):
        keywords.merge_keywords_summary(spark, path, occurrences(spark, 100), batch_id=2)
    assert total(keywords.merge_keywords_summary(spark, path, occurrences(spark, 10), batch_id=1)) == [11]
    assert total(keywords.merge_keywords_summary(spark, path, occurrences(spark, 100), batch_id=2)) == [111]


def test_the_bucket_count_stays(spark):
    path = fresh_folder(spark, "keywords")
    keywords.initialize_keywords_summary(spark, path, occurrences(spark, 1), buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        keywords.merge_keywords_summary(spark, path, occurrences(spark, 1), batch_id=1, buckets=8)
