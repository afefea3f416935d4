"""Analytical questions answered straight from the raw logs.

These read the raw tables, so staging filters do not apply.  Every ranking is a dense
rank over a grouped result: the rows being ranked are already one per user or document,
and the top-k filter keeps ties (``rnk <= n``), so "top 10" can return more than ten rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.numeric import percentage, round_half_even
from clicktrail.operators.ranges import top_by_dense_rank

RATE_COLUMNS = [
    "search_date",
    "total_searches",
    "searches_with_clicks",
    "percentage_with_clicks",
    "overall_percentage_with_clicks",
]


def visits_with_clicks(clicks: DataFrame) -> DataFrame:
    """Distinct visit ids of clicks, neither NULL nor empty, in byte order."""
    visit = F.col("visitId")
    return (
        clicks.select(visit)
        .where(visit.isNotNull() & (visit != ""))
        .distinct()
        .orderBy(visit)
    )


def period_start(as_of: Column | _dt.datetime | str | None, days: int) -> Column:
    """``as_of - days * 24 h``; ``as_of`` defaults to the current wall-clock time."""
    if as_of is None:
        end = F.localtimestamp()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        value = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        end = F.lit(value).cast("timestamp_ntz")
    return end - F.make_dt_interval(F.lit(days))


def _daily_rates(rows: DataFrame, clicked: Column) -> DataFrame:
    """Daily totals and shares, with the whole-period share on every row.

    The period total is taken over the grouped daily rows (a handful per period), never
    over the raw rows: an un-partitioned window over raw rows would funnel the whole
    period through one task.
    """
    daily = rows.groupBy(F.to_date("datetime").alias("search_date")).agg(
        F.count(F.lit(1)).alias("total_searches"),
        F.count_if(clicked).cast("bigint").alias("searches_with_clicks"),
    )
    whole = Window.partitionBy()
    return daily.select(
        "search_date",
        "total_searches",
        "searches_with_clicks",
        percentage(F.col("searches_with_clicks"), F.col("total_searches")).alias(
            "percentage_with_clicks"
        ),
        percentage(
            F.sum("searches_with_clicks").over(whole), F.sum("total_searches").over(whole)
        ).alias("overall_percentage_with_clicks"),
    ).orderBy("search_date")


def click_rate_by_flag(
    searches: DataFrame, as_of: Column | _dt.datetime | str | None = None, days: int = 7
) -> DataFrame:
    """Daily share of recent searches whose client flag ``withClicks`` is ``'t'``.

    The period is ``datetime >= as_of - days x 24 h`` with no upper bound.
    """
    recent = searches.where(F.col("datetime") >= period_start(as_of, days))
    return _daily_rates(recent, F.col("withClicks") == "t")


def click_rate_by_join(
    searches: DataFrame,
    clicks: DataFrame,
    as_of: Column | _dt.datetime | str | None = None,
    days: int = 7,
) -> DataFrame:
    """Daily share of recent searches that some click refers to, at any time.

    Searches collapse to distinct ``(id, datetime)`` pairs.  Clicks are reduced to the
    distinct search ids they refer to before the join, so the join's right side is at
    most one row per search, and the period filter runs before the join.
    """
    pairs = (
        searches.select("id", "datetime")
        .where(F.col("datetime") >= period_start(as_of, days))
        .distinct()
    )
    clicked_ids = (
        clicks.where(F.col("clickId").isNotNull() & F.col("searchId").isNotNull())
        .select(F.col("searchId").alias("clicked_id"))
        .distinct()
    )
    flagged = pairs.join(clicked_ids, pairs["id"] == clicked_ids["clicked_id"], "left")
    return _daily_rates(flagged, F.col("clicked_id").isNotNull())


def _top_by_dense_rank(scored: DataFrame, score: str, n: int, tie_break: str) -> DataFrame:
    return top_by_dense_rank(scored, score, n).orderBy(F.col(score).desc(), F.col(tie_break))


def top_users_by_source(
    searches: DataFrame, clicks: DataFrame, prefix: str = "Confluence", n: int = 10
) -> DataFrame:
    """Most active users by distinct searches, among users who clicked a result from a
    source whose name starts with ``prefix`` (case-sensitive).

    Qualifying users come from the searches behind the matching clicks (an inner join on
    the search id, then a semi-join on the user); their distinct searches are counted
    over all their search rows.  NULL and empty users never qualify.
    """
    source_clicks = (
        clicks.where(F.col("sourceName").startswith(prefix) & F.col("searchId").isNotNull())
        .select(F.col("searchId").alias("clicked_search_id"))
        .distinct()
    )
    known_users = searches.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    qualifying = (
        known_users.join(
            source_clicks, known_users["id"] == source_clicks["clicked_search_id"], "inner"
        )
        .select(F.col("userId").alias("qualified_user"))
        .distinct()
    )
    counts = (
        known_users.join(
            qualifying, known_users["userId"] == qualifying["qualified_user"], "left_semi"
        )
        .groupBy("userId")
        .agg(F.countDistinct("id").alias("total_searches"))
    )
    return _top_by_dense_rank(counts, "total_searches", n, "userId").select(
        "userId", "total_searches", "rnk"
    )


def top_documents(clicks: DataFrame, n: int = 10) -> DataFrame:
    """Most clicked documents (URL, title and source together) with mean click rank."""
    grouped = (
        clicks.where(F.col("documentUrl").isNotNull() & F.col("clickRank").isNotNull())
        .groupBy("documentUrl", "documentTitle", "sourceName")
        .agg(
            F.count(F.lit(1)).alias("total_clicks"),
            round_half_even(F.avg("clickRank"), 2).alias("average_click_rank"),
        )
    )
    return _top_by_dense_rank(grouped, "total_clicks", n, "documentUrl").select(
        "documentUrl", "documentTitle", "sourceName", "total_clicks", "average_click_rank", "rnk"
    )
