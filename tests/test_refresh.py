"""The full refresh: rows of every model, written checks, and a rebuild after a stop."""

from __future__ import annotations

import pytest

from clicktrail.plans import refresh
from clicktrail.plans.models import MODEL_INPUTS
from clicktrail.session import fresh_folder
from clicktrail.sources.logs import read_logs


def test_refresh_after_a_stop_rebuilds_every_model(spark, sf0001, monkeypatch):
    logs, warehouse = read_logs(spark, sf0001), fresh_folder(spark, "test-refresh")
    build = refresh.build_model
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "build_model", lambda name, inputs: (
            1 / 0 if name == "mart_daily_traffic" else build(name, inputs)))
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_models(spark, logs, warehouse)
    result = refresh.refresh_models(spark, logs, warehouse)

    rows = {r.model: r.rows for r in result.report.collect()}
    assert list(rows) == list(MODEL_INPUTS) and len(rows) == 13
    searches = logs.searches.where("id IS NOT NULL AND datetime IS NOT NULL")
    assert rows["stg_searches"] == searches.count()
    assert rows["mart_daily_traffic"] == searches.selectExpr("date(datetime)").distinct().count()
    assert rows["mart_all_events"] == rows["int_all_events_union"] == sum(
        result.models[name].where("visitId IS NOT NULL").count()
        for name in ("stg_searches", "stg_clicks", "stg_custom_events"))

    written = spark.read.parquet(f"{warehouse}/checks/run_data_checks").collect()
    assert len(written) == 17 and all(r.passed == (r.failures == 0) for r in written)
