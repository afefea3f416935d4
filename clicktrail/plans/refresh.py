"""Full rebuild of the search-analytics warehouse from the five raw logs.

Staging models are published as temporary views (lazy, nothing stored).  Intermediate
models and marts are written as Parquet tables under ``<warehouse>/<layer>/<model>`` in
dependency order, and each is read back from storage for the models that consume it, so
every mart's plan starts from stored tables rather than re-deriving its inputs, and no
model ever writes over a table its own plan reads.  A rerun rebuilds everything in full
with overwrite, giving identical tables.  The declared checks then run on the built
models; failing checks are reported in ``<warehouse>/checks`` and do not fail the build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.checks import run_checks
from clicktrail.plans.models import (
    INTERMEDIATE_MODELS,
    MART_MODELS,
    MODEL_INPUTS,
    STAGING_MODELS,
    build_model,
)
from clicktrail.sources.logs import RawLogs

REPORT_SCHEMA = "model string, layer string, rows bigint"


def layer_of(model: str) -> str:
    if model in STAGING_MODELS:
        return "staging"
    if model in INTERMEDIATE_MODELS:
        return "intermediate"
    if model in MART_MODELS:
        return "marts"
    raise KeyError(model)


@dataclass(frozen=True)
class RefreshResult:
    report: DataFrame  # model, layer, rows
    checks: DataFrame  # model, column, rule, failures, passed
    models: dict[str, DataFrame]  # each model, as published or read back


def refresh_models(spark: SparkSession, logs: RawLogs, warehouse: str) -> RefreshResult:
    """Rebuild all 13 models from ``logs`` into ``warehouse`` and run the declared checks."""
    base = warehouse.rstrip("/")
    available: dict[str, DataFrame] = {
        "search_log": logs.searches,
        "click_log": logs.clicks,
        "custom_event_log": logs.custom_events,
        "search_keywords": logs.keywords,
        "search_groups": logs.groups,
    }
    report: list[tuple[str, str, int]] = []
    for model in MODEL_INPUTS:  # dependency order
        layer = layer_of(model)
        built = build_model(model, available)
        if layer == "staging":
            built.createOrReplaceTempView(model)
            available[model] = built
        else:
            path = f"{base}/{layer}/{model}"
            built.write.mode("overwrite").parquet(path)
            available[model] = spark.read.parquet(path)
            available[model].createOrReplaceTempView(model)
        report.append((model, layer, available[model].count()))

    models = {name: available[name] for name in MODEL_INPUTS}
    checks_path = f"{base}/checks/run_data_checks"
    run_checks(models).write.mode("overwrite").parquet(checks_path)
    checks = spark.read.parquet(checks_path)
    return RefreshResult(spark.createDataFrame(report, REPORT_SCHEMA), checks, models)
