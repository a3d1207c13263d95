"""Names of the jobs and queries, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dailypanel.plans import (
    archive, jobs, regional, sheets,
    
)

Query = Callable[[SparkSession, str], DataFrame]

LOAD_JOBS = {
    "regional": jobs.run_regional_daily,
    "archive": jobs.run_archive,
    "legacy": jobs.run_legacy_regional_daily,
    "global": jobs.run_global_daily,
    "patients": jobs.run_line_list,
    "tests": jobs.run_test_counts,
    "pages": jobs.run_page_snapshots,
    "portal": jobs.run_portal_snapshots,
    "sheets": sheets.run_sheet_bundle,
    "all": jobs.run_scheduled_refresh,
}


def _public(module) -> dict[str, Query]:
    out = {}
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and not name.startswith("run_"):
                out[name] = fn
    return out


def queries() -> dict[str, Query]:
    """Every query taking (spark, tables_dir), by name."""
    out: dict[str, Query] = {}
    return out
