"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw Parquet tables under ``root`` (``search_log``, ``click_log``,
``custom_event_log``, ``search_keywords``, ``search_groups``, ``landing_objects``) and
returns a DataFrame; the caller decides whether to show, count or write it.  Jobs that
are defined by what they write (tables, quarantines) write into a fresh folder under the
session's checkpoint directory and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import (
    approx, checks, ingest, insights, marts, quality, search_quality, staging, timeline,
)
from clicktrail.plans import load, refresh, upkeep
from clicktrail.plans.models import build_models, stage
from clicktrail.session import fresh_folder
from clicktrail.sources import landing
from clicktrail.sources.logs import read_logs, read_table

# --- staging -------------------------------------------------------------------------


def stg_searches(spark: SparkSession, root: str) -> DataFrame:
    """Raw searches with an id and a time, plus two JSON payload values."""
    return staging.stg_searches(read_table(spark, root, "search_log"))


def stg_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Raw clicks with an id and a time, with four JSON payload values."""
    return staging.stg_clicks(read_table(spark, root, "click_log"))


def stg_custom_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw custom events with an id and a time, with two JSON payload values."""
    return staging.stg_custom_events(read_table(spark, root, "custom_event_log"))


def stg_keywords(spark: SparkSession, root: str) -> DataFrame:
    """All keyword rows, projected."""
    return staging.stg_keywords(read_table(spark, root, "search_keywords"))


def stg_groups(spark: SparkSession, root: str) -> DataFrame:
    """All user-group rows, projected."""
    return staging.stg_groups(read_table(spark, root, "search_groups"))


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by staging per raw event log."""
    logs = read_logs(spark, root)
    return staging.staging_rejects(logs.searches, logs.clicks, logs.custom_events)


# --- timeline ------------------------------------------------------------------------


def int_all_events_union(spark: SparkSession, root: str) -> DataFrame:
    """Sequenced timeline of staged events with a visit id."""
    staged = stage(read_logs(spark, root))
    return timeline.int_all_events_union(staged.searches, staged.clicks, staged.custom_events)


def mart_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the timeline mart and return it ordered by visit and sequence number."""
    table = int_all_events_union(spark, root)
    path = fresh_folder(spark, "mart_all_events")
    table.write.mode("overwrite").parquet(path)
    return timeline.mart_all_events(spark.read.parquet(path))


def visit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline of every visit over the raw logs (no staging filter)."""
    logs = read_logs(spark, root)
    return timeline.visit_timeline(logs.searches, logs.clicks, logs.custom_events)


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-visit counts, first and last time and duration of the staged timeline.

    The summary needs no sequencing, so it aggregates the staged event stream directly.
    """
    staged = stage(read_logs(spark, root))
    events = timeline.event_stream(staged.searches, staged.clicks, staged.custom_events)
    return timeline.visit_summary(events.withColumnRenamed("visit", "visit_id"))


# --- sessions, profiles and marts ----------------------------------------------------


def int_search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Staged searches x their keywords x their groups."""
    staged = stage(read_logs(spark, root))
    return marts.int_search_sessions(staged.searches, staged.keywords, staged.groups)


def int_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-user profile from staged searches."""
    return marts.int_user_profiles(stg_searches(spark, root))


def mart_search_activity(spark: SparkSession, root: str) -> DataFrame:
    """The search fact table."""
    return build_models(read_logs(spark, root), "mart_search_activity")["mart_search_activity"]


def mart_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct users, searches, clicks and clicking visitors."""
    staged = stage(read_logs(spark, root))
    return marts.mart_daily_traffic(marts.search_clicks(staged.searches, staged.clicks))


def mart_user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per-user distinct searches and clicks and first and last search time."""
    staged = stage(read_logs(spark, root))
    return marts.mart_user_engagement(marts.search_clicks(staged.searches, staged.clicks))


def mart_keywords_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-keyword occurrences and first and last sighting."""
    return marts.mart_keywords_summary(stg_keywords(spark, root))


# --- questions over the raw logs -----------------------------------------------------


def visits_with_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every visit with at least one click."""
    return insights.visits_with_clicks(read_table(spark, root, "click_log"))


def click_rate_by_flag(
    spark: SparkSession, root: str, as_of: str | _dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Daily share of recent searches flagged as clicked (``as_of`` defaults to now)."""
    return insights.click_rate_by_flag(read_table(spark, root, "search_log"), as_of, days)


def click_rate_by_join(
    spark: SparkSession, root: str, as_of: str | _dt.datetime | None = None, days: int = 7
) -> DataFrame:
    """Daily share of recent searches that received a click (``as_of`` defaults to now)."""
    logs = read_logs(spark, root)
    return insights.click_rate_by_join(logs.searches, logs.clicks, as_of, days)


def top_users_by_source(
    spark: SparkSession, root: str, prefix: str = "Confluence", n: int = 10
) -> DataFrame:
    """Most active users among those who clicked a document from a source prefix."""
    logs = read_logs(spark, root)
    return insights.top_users_by_source(logs.searches, logs.clicks, prefix, n)


def top_documents(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Most clicked documents with their average click rank."""
    return insights.top_documents(read_table(spark, root, "click_log"), n)


# --- how well searches are served ----------------------------------------------------


def zero_result_queries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most frequent queries without results, per week."""
    return search_quality.zero_result_queries(stg_searches(spark, root), n)


def search_quality_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Searches, click rate and mean reciprocal rank of each query."""
    return search_quality.search_quality_by_query(stg_searches(spark, root), stg_clicks(spark, root))


def split_test_results(spark: SparkSession, root: str) -> DataFrame:
    """Click rate, its error and mean reciprocal rank of each split-test version."""
    return search_quality.split_test_results(stg_searches(spark, root), stg_clicks(spark, root))


def search_latency_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Response-time percentiles per date and query pipeline."""
    return search_quality.search_latency_by_day(stg_searches(spark, root))


def query_reformulations(spark: SparkSession, root: str) -> DataFrame:
    """What people search next after a query without a click, and whether that worked."""
    return search_quality.query_reformulations(stg_searches(spark, root), stg_clicks(spark, root))


def bot_traffic_share(
    spark: SparkSession, root: str, bot_visit: str = search_quality.MONITORING_VISIT
) -> DataFrame:
    """Share of each day's events that comes from the monitoring visit."""
    staged = stage(read_logs(spark, root))
    events = timeline.event_stream(staged.searches, staged.clicks, staged.custom_events)
    return search_quality.bot_traffic_share(events, bot_visit)


def attribute_anonymous_events(spark: SparkSession, root: str) -> DataFrame:
    """Events without a user, with the user last known for their visitor."""
    staged = stage(read_logs(spark, root))
    return search_quality.attribute_anonymous_events(staged.searches, staged.clicks, staged.custom_events)


# --- upkeep of the raw logs ----------------------------------------------------------


def deduplicate_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write the event logs anew with one row per event; one report row per event."""
    return upkeep.deduplicate_logs(spark, read_logs(spark, root), fresh_folder(spark, "clean-logs"))


# --- quality -------------------------------------------------------------------------


def orphan_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Write the staged clicks whose search is missing, with the reason, and return them."""
    staged = stage(read_logs(spark, root))
    path = fresh_folder(spark, "orphan_clicks")
    quality.orphan_clicks(staged.clicks, staged.searches).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def json_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Top-level key profile of the six JSON payload columns."""
    logs = read_logs(spark, root)
    return quality.json_key_coverage(logs.searches, logs.clicks, logs.custom_events)


def check_not_null(
    spark: SparkSession, root: str, model: str = "stg_clicks", column: str = "searchId"
) -> DataFrame:
    """Rows of a model whose column is NULL."""
    return checks.check_not_null(build_models(read_logs(spark, root), model)[model], column)


def check_unique(
    spark: SparkSession, root: str, model: str = "stg_clicks", column: str = "clickId"
) -> DataFrame:
    """Values of a model column that occur more than once."""
    return checks.check_unique(build_models(read_logs(spark, root), model)[model], column)


def check_accepted_values(
    spark: SparkSession,
    root: str,
    model: str = "mart_all_events",
    column: str = "event_type",
    values: tuple[str, ...] = ("search", "click", "custom_event"),
) -> DataFrame:
    """Values of a model column outside an accepted list."""
    return checks.check_accepted_values(
        build_models(read_logs(spark, root), model)[model], column, list(values)
    )


def run_data_checks(spark: SparkSession, root: str) -> DataFrame:
    """The 17 declared rules evaluated on the models built from the raw logs."""
    return checks.run_checks(build_models(read_logs(spark, root)))


# --- approximate marts ---------------------------------------------------------------


def approx_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic with sketch-based distinct counts."""
    staged = stage(read_logs(spark, root))
    return approx.approx_daily_traffic(marts.search_clicks(staged.searches, staged.clicks))


def approx_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User profiles with a sketch-based distinct visitor count."""
    return approx.approx_user_profiles(stg_searches(spark, root))



# --- CSV ingestion -------------------------------------------------------------------


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_objects")


def _normalized_cells(spark: SparkSession, root: str, prefix: str = "", with_header: bool = False) -> DataFrame:
    return ingest.normalize_null_tokens(landing.read_csv_objects(_landing(spark, root), prefix, with_header))


def discover_csv_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """CSV objects under a prefix and the raw table each one loads into."""
    return landing.discover_csv_objects(_landing(spark, root), prefix)


def read_csv_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Text cells of the CSV objects: one row per object, data record and header column."""
    return landing.read_csv_objects(_landing(spark, root), prefix)


def normalize_null_tokens(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """CSV cells with missing-value tokens turned into NULL."""
    return _normalized_cells(spark, root, prefix)


def detect_datetime_columns(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Per CSV object and column: whether its first 100 values are datetimes."""
    detected = ingest.detect_datetime_columns(_normalized_cells(spark, root, prefix))
    return detected.select("object_key", "column_name", "sampled", "best_matches", "is_datetime")


def coerce_datetimes(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Cells of detected datetime columns with their parsed wall-clock time."""
    cells = _normalized_cells(spark, root, prefix)
    return ingest.coerce_datetimes(cells, ingest.detect_datetime_columns(cells))


def infer_column_types(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Stored type of each column of each CSV object."""
    cells = _normalized_cells(spark, root, prefix, with_header=True)
    return ingest.infer_column_types(cells, ingest.detect_datetime_columns(cells))


def load_raw_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Load every CSV object into its own raw table in a fresh warehouse folder."""
    warehouse = fresh_folder(spark, "raw-tables")
    return load.load_raw_files(spark, _landing(spark, root), warehouse, prefix)


def legacy_parity_load(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Load CSV objects with the earlier loader's type and date rules, for parity."""
    warehouse = fresh_folder(spark, "legacy-raw-tables")
    return load.load_raw_files(spark, _landing(spark, root), warehouse, prefix, legacy_types=True)


# --- warehouse refresh ---------------------------------------------------------------


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all models into a fresh warehouse folder; one row per model with its size."""
    warehouse = fresh_folder(spark, "warehouse")
    return refresh.refresh_models(spark, read_logs(spark, root), warehouse).report
