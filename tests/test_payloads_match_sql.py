"""Payload, request and ingest reports equal DuckDB statements of them,
which parse the bodies with DuckDB's own JSON reader."""

from __future__ import annotations

import pytest

from pluvio.plans import current, ingest, landings, payload_sql
from tests.helpers import assert_matches_sql

CASES = {
    "history_requests": (landings.run_history_requests, landings.HISTORY_REQUESTS_SQL),
    "current_requests": (landings.run_current_requests, landings.CURRENT_REQUESTS_SQL),
    "rejected_history_payloads": (landings.run_rejected_history_payloads, landings.REJECTED_HISTORY_PAYLOADS_SQL),
    "rejected_current_payloads": (landings.run_rejected_current_payloads, landings.REJECTED_CURRENT_PAYLOADS_SQL),
    "missing_history_responses": (landings.run_missing_history_responses, landings.MISSING_HISTORY_RESPONSES_SQL),
    "fetch_plan_coverage": (landings.run_fetch_plan_coverage, landings.FETCH_PLAN_COVERAGE_SQL),
    "flatten_current": (current.run_flatten_current, payload_sql.FLATTEN_CURRENT_SQL),
    "rainfall_map_points": (current.run_rainfall_map_points, current.RAINFALL_MAP_POINTS_SQL),
    "watchlist_rainfall_map": (current.run_watchlist_rainfall_map, current.WATCHLIST_RAINFALL_MAP_SQL),
    "ingest_history": (ingest.run_ingest_history, payload_sql.INGEST_HISTORY_SQL),
    "plan_history_exports": (ingest.run_plan_history_exports, payload_sql.PLAN_HISTORY_EXPORTS_SQL),
    "upsert_measurements": (ingest.run_upsert_measurements, payload_sql.UPSERT_MEASUREMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    from tests.conftest import data_root
    import os

    tables_dir = os.path.join(data_root(), folder)
    run, sql = CASES[name]
    assert_matches_sql(run(spark, tables_dir), tables_dir, sql)
