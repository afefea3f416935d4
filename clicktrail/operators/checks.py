"""Column rules on built models: not NULL, unique and accepted values.

Each rule has a detail form that returns the offending rows or values, and all declared
rules can be evaluated together into one report (``run_checks``).  The report reads each
model once: a uniqueness rule groups the model by its column, and the model's NULLs are
counted within the same groups.  Only a model with several uniqueness rules, or with one
beside accepted values, is read again for the further ones.  Failures are reported, never
raised, so a build can decide for itself what a failed rule means.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column", "rule", "failures", "passed"]


def check_not_null(model: DataFrame, column: str) -> DataFrame:
    """The rows of ``model`` whose ``column`` is NULL, all columns unchanged."""
    return model.where(F.col(column).isNull())


def check_unique(model: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count."""
    return (
        model.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(model: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact), with row counts."""
    value = F.col(column)
    return (
        model.where(value.isNotNull() & ~value.isin(*values))
        .groupBy(value.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str  # 'not_null', 'unique' or 'accepted_values'
    values: tuple[str, ...] = ()


# The declared rules of the search-analytics models.
DECLARED_RULES: tuple[Rule, ...] = (
    Rule("stg_clicks", "clickId", "not_null"),
    Rule("stg_clicks", "clickId", "unique"),
    Rule("stg_clicks", "searchId", "not_null"),
    Rule("stg_searches", "id", "not_null"),
    Rule("stg_keywords", "searchId", "not_null"),
    Rule("stg_keywords", "keyword", "not_null"),
    Rule("stg_custom_events", "customEventId", "not_null"),
    Rule("stg_custom_events", "customEventId", "unique"),
    Rule("mart_keywords_summary", "keyword", "not_null"),
    Rule("mart_user_engagement", "user_id", "not_null"),
    Rule("mart_user_engagement", "user_id", "unique"),
    Rule("mart_search_activity", "search_id", "not_null"),
    Rule("mart_search_activity", "user_id", "not_null"),
    Rule("mart_all_events", "visit_id", "not_null"),
    Rule("mart_all_events", "event_id", "not_null"),
    Rule("mart_all_events", "event_type", "accepted_values", ("search", "click", "custom_event")),
    Rule("mart_daily_traffic", "date", "not_null"),
)


def _failures(model: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row with the failures of each rule as ``r0, r1, ...``, from one pass over ``model``.

    A uniqueness rule may only stand beside not-NULL rules.
    """
    unique = next((r.column for r in rules if r.rule == "unique"), None)
    if unique is None:
        return model.agg(*(
            (F.count_if(F.col(r.column).isNull()) if r.rule == "not_null" else F.count_distinct(
                F.when(~F.col(r.column).isin(*r.values), F.col(r.column).cast("string")))).alias(f"r{i}")
            for i, r in enumerate(rules)
        ))
    nulls = {i: F.count_if(F.col(r.column).isNull()) for i, r in enumerate(rules) if r.rule == "not_null"}
    groups = model.groupBy(F.col(unique).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), *(count.alias(f"r{i}") for i, count in nulls.items()))
    repeated = F.count_if(F.col("value").isNotNull() & (F.col("n") > 1))
    return groups.agg(*(
        (F.coalesce(F.sum(f"r{i}"), F.lit(0)) if i in nulls else repeated).alias(f"r{i}") for i in range(len(rules))
    ))


def _passes(rules: list[Rule]) -> list[list[Rule]]:
    """The rules of one model in groups that one pass each can evaluate."""
    unique = [[r] for r in rules if r.rule == "unique"]
    accepted = [r for r in rules if r.rule == "accepted_values"]
    passes = [*unique, accepted] if accepted or not unique else unique
    passes[0] = passes[0] + [r for r in rules if r.rule == "not_null"]
    return passes


def run_checks(models: dict[str, DataFrame], rules: tuple[Rule, ...] = DECLARED_RULES) -> DataFrame:
    """Evaluate ``rules`` on ``models`` and return one report row per rule."""
    by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        by_model.setdefault(rule.model, []).append(rule)
    parts = [
        _failures(models[name], group).select(F.inline(F.array(*(
            F.struct(
                F.lit(r.model).alias("model"), F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule"),
                F.col(f"r{i}").cast("bigint").alias("failures"))
            for i, r in enumerate(group)
        ))))
        for name, model_rules in by_model.items() for group in _passes(model_rules)
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)
