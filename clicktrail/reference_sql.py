"""Independent SQL statements of what the queries return, for cross-checking in DuckDB.

Each ``.sql`` file beside the query code states one query's result over the raw tables,
registered as views named ``search_log``, ``click_log``, ``custom_event_log``,
``search_keywords`` and ``search_groups``.  The tests run them in DuckDB and compare the
rows with the Spark result; they are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("clicktrail.operators",)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query that has one."""
    out: dict[str, str] = {}
    for package in _SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
