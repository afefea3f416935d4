"""The model graph of the search-analytics warehouse, as lazy DataFrames.

``build_models`` wires staging, intermediate models and marts together exactly as the
refresh job materialises them, but without writing anything; callers that only need one
model get a plan in which Catalyst prunes everything else away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktrail.operators import marts, staging, timeline
from clicktrail.sources.logs import RawLogs

STAGING_MODELS = ("stg_searches", "stg_clicks", "stg_custom_events", "stg_keywords", "stg_groups")
INTERMEDIATE_MODELS = ("int_all_events_union", "int_search_sessions", "int_user_profiles")
MART_MODELS = (
    "mart_all_events",
    "mart_search_activity",
    "mart_daily_traffic",
    "mart_user_engagement",
    "mart_keywords_summary",
)

# What each model reads, in a valid build order.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_searches": ("search_log",),
    "stg_clicks": ("click_log",),
    "stg_custom_events": ("custom_event_log",),
    "stg_keywords": ("search_keywords",),
    "stg_groups": ("search_groups",),
    "int_all_events_union": ("stg_searches", "stg_clicks", "stg_custom_events"),
    "int_search_sessions": ("stg_searches", "stg_keywords", "stg_groups"),
    "int_user_profiles": ("stg_searches",),
    "mart_all_events": ("int_all_events_union",),
    "mart_search_activity": ("int_search_sessions", "stg_clicks", "int_user_profiles"),
    "mart_daily_traffic": ("mart_search_activity",),
    "mart_user_engagement": ("mart_search_activity",),
    "mart_keywords_summary": ("stg_keywords",),
}


@dataclass(frozen=True)
class Staged:
    searches: DataFrame
    clicks: DataFrame
    custom_events: DataFrame
    keywords: DataFrame
    groups: DataFrame


def stage(logs: RawLogs) -> Staged:
    return Staged(
        searches=staging.stg_searches(logs.searches),
        clicks=staging.stg_clicks(logs.clicks),
        custom_events=staging.stg_custom_events(logs.custom_events),
        keywords=staging.stg_keywords(logs.keywords),
        groups=staging.stg_groups(logs.groups),
    )


def build_model(name: str, inputs: dict[str, DataFrame]) -> DataFrame:
    """Build model ``name`` from its already available inputs (raw tables or models)."""
    get = inputs.__getitem__
    builders = {
        "stg_searches": lambda: staging.stg_searches(get("search_log")),
        "stg_clicks": lambda: staging.stg_clicks(get("click_log")),
        "stg_custom_events": lambda: staging.stg_custom_events(get("custom_event_log")),
        "stg_keywords": lambda: staging.stg_keywords(get("search_keywords")),
        "stg_groups": lambda: staging.stg_groups(get("search_groups")),
        "int_all_events_union": lambda: timeline.int_all_events_union(
            get("stg_searches"), get("stg_clicks"), get("stg_custom_events")
        ),
        "int_search_sessions": lambda: marts.int_search_sessions(
            get("stg_searches"), get("stg_keywords"), get("stg_groups")
        ),
        "int_user_profiles": lambda: marts.int_user_profiles(get("stg_searches")),
        "mart_all_events": lambda: timeline.mart_all_events(get("int_all_events_union")),
        "mart_search_activity": lambda: marts.mart_search_activity(
            get("int_search_sessions"), get("stg_clicks"), get("int_user_profiles")
        ),
        "mart_daily_traffic": lambda: marts.mart_daily_traffic(get("mart_search_activity")),
        "mart_user_engagement": lambda: marts.mart_user_engagement(get("mart_search_activity")),
        "mart_keywords_summary": lambda: marts.mart_keywords_summary(get("stg_keywords")),
    }
    return builders[name]()


def build_models(logs: RawLogs, *names: str) -> dict[str, DataFrame]:
    """The named models (by default all thirteen) and what they are built from, over ``logs``."""
    wanted = set(names or MODEL_INPUTS)
    for name in reversed(MODEL_INPUTS):  # a model comes after its inputs
        if name in wanted:
            wanted.update(MODEL_INPUTS[name])
    models: dict[str, DataFrame] = {
        "search_log": logs.searches,
        "click_log": logs.clicks,
        "custom_event_log": logs.custom_events,
        "search_keywords": logs.keywords,
        "search_groups": logs.groups,
    }
    for name in (name for name in MODEL_INPUTS if name in wanted):
        models[name] = build_model(name, models)
    return models
