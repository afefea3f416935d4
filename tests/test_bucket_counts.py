"""A table keeps the number of buckets it was started with."""

from __future__ import annotations

import pytest

from clicktrail.incremental.search_clicks import merge_daily_traffic, merge_user_engagement
from clicktrail.incremental.timeline import initialize_timeline, merge_timeline
from clicktrail.schemas import schema
from clicktrail.session import fresh_folder


@pytest.mark.parametrize("start, merge, logs", [
    (merge_user_engagement, merge_user_engagement, ["search_log", "click_log"]),
    (merge_daily_traffic, merge_daily_traffic, ["search_log", "click_log"]),
    (initialize_timeline, merge_timeline, ["search_log", "click_log", "custom_event_log"]),
])
def test_another_bucket_count_is_refused(spark, start, merge, logs):
    path = fresh_folder(spark, "table")
    empty = [spark.createDataFrame([], schema(name)) for name in logs]
    start(spark, path, *empty, batch_id=0, buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        merge(spark, path, *empty, batch_id=1, buckets=8)
