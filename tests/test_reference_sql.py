"""Every job with reference SQL returns exactly the rows the SQL states,
on the smallest tables and on the copy with nulls and repeated keys."""

import os

import pytest

from tests.reference import duckdb_rows, spark_rows
from tremorcast.plans import events, history, requests, updates, verification
from tremorcast.plans import cells as cell_plans
from tremorcast.streaming import lookup_stream, panel_stream, store_stream

CASES = {
    "load_history_panel": (history.load_history_panel, history.LOAD_HISTORY_PANEL_SQL),
    "clean_history": (history.clean_history, history.CLEAN_HISTORY_SQL),
    "history_year_range": (history.history_year_range, history.HISTORY_YEAR_RANGE_SQL),
    "last_history_year": (history.last_history_year, history.LAST_HISTORY_YEAR_SQL),
    "history_states": (history.history_states, history.HISTORY_STATES_SQL),
    "state_label_rate": (history.state_label_rate, history.STATE_LABEL_RATE_SQL),
    "future_calendar": (history.future_calendar, history.FUTURE_CALENDAR_SQL),
    "future_grid": (history.future_grid, history.FUTURE_GRID_SQL),
    "extend_panel": (history.extend_panel, history.EXTEND_PANEL_SQL),
    "preview_grid": (history.preview_grid, history.PREVIEW_GRID_SQL),
    "split_train_test": (history.split_train_test, history.SPLIT_TRAIN_TEST_SQL),
    "forecast_row_counts": (history.forecast_row_counts, history.FORECAST_ROW_COUNTS_SQL),
    "dropped_unseen_states": (history.dropped_unseen_states, history.DROPPED_UNSEEN_STATES_SQL),
    "index_states": (history.index_states, history.INDEX_STATES_SQL),
    "one_hot_states": (history.one_hot_states, history.ONE_HOT_STATES_SQL),
    "assemble_features": (history.assemble_features, history.ASSEMBLE_FEATURES_SQL),
    "history_vs_events_reconcile": (history.history_vs_events_reconcile, history.HISTORY_VS_EVENTS_RECONCILE_SQL),
    "history_quality_report": (history.history_quality_report, history.HISTORY_QUALITY_REPORT_SQL),
    "latest_event_revisions": (events.latest_event_revisions, events.LATEST_EVENT_REVISIONS_SQL),
    "monthly_panel": (events.monthly_panel, events.MONTHLY_PANEL_SQL),
    "dense_monthly_panel": (events.dense_monthly_panel, events.DENSE_MONTHLY_PANEL_SQL),
    "zone_monthly_panel": (events.zone_monthly_panel, events.ZONE_MONTHLY_PANEL_SQL),
    "busiest_zone_months": (events.busiest_zone_months, events.BUSIEST_ZONE_MONTHS_SQL),
    "late_event_arrivals": (events.late_event_arrivals, events.LATE_EVENT_ARRIVALS_SQL),
    "zone_label_rate": (events.zone_label_rate, events.ZONE_LABEL_RATE_SQL),
    "event_zone_state_mismatch": (events.event_zone_state_mismatch, events.EVENT_ZONE_STATE_MISMATCH_SQL),
    "ingest_quake_events": (events.ingest_quake_events, events.INGEST_QUAKE_EVENTS_SQL),
    "merge_event_batches": (events.merge_event_batches, events.MERGE_EVENT_BATCHES_SQL),
    "assign_event_zones": (events.assign_event_zones, events.ASSIGN_EVENT_ZONES_SQL),
    "mark_aftershocks": (events.mark_aftershocks, events.MARK_AFTERSHOCKS_SQL),
    "merge_events_into_history": (updates.merge_events_into_history, updates.MERGE_EVENTS_INTO_HISTORY_SQL),
    "verify_served_forecasts": (verification.verify_served_forecasts, verification.VERIFY_SERVED_FORECASTS_SQL),
    "pivot_cells": (cell_plans.pivot_cells, cell_plans.PIVOT_CELLS_SQL),
    "serving_keys_malformed": (cell_plans.serving_keys_malformed, cell_plans.SERVING_KEYS_MALFORMED_SQL),
    "decode_cells_fixed": (cell_plans.decode_cells_fixed, cell_plans.DECODE_CELLS_FIXED_SQL),
    "decode_cells_sniffed": (cell_plans.decode_cells_sniffed, cell_plans.DECODE_CELLS_SNIFFED_SQL),
    "cell_encoding_profile": (cell_plans.cell_encoding_profile, cell_plans.CELL_ENCODING_PROFILE_SQL),
    "serving_row_by_key": (cell_plans.serving_row_by_key, cell_plans.SERVING_ROW_BY_KEY_SQL),
    "serving_vs_history_diff": (cell_plans.serving_vs_history_diff, cell_plans.SERVING_VS_HISTORY_DIFF_SQL),
    "assemble_records": (requests.assemble_records, requests.ASSEMBLE_RECORDS_SQL),
    "lookup_report_text": (requests.lookup_report_text, requests.LOOKUP_REPORT_TEXT_SQL),
    "lookup_report_typed": (requests.lookup_report_typed, requests.LOOKUP_REPORT_TYPED_SQL),
    "risk_report": (cell_plans.risk_report, cell_plans.RISK_REPORT_SQL),
    "normalize_requests_text": (requests.normalize_requests_text, requests.NORMALIZE_REQUESTS_TEXT_SQL),
    "normalize_requests_typed": (requests.normalize_requests_typed, requests.NORMALIZE_REQUESTS_TYPED_SQL),
    "check_required": (requests.check_required, requests.CHECK_REQUIRED_SQL),
    "check_state_domain": (requests.check_state_domain, requests.CHECK_STATE_DOMAIN_SQL),
    "check_bounds": (requests.check_bounds, requests.CHECK_BOUNDS_SQL),
    "request_row_keys": (requests.request_row_keys, requests.REQUEST_ROW_KEYS_SQL),
    "classify_requests": (requests.classify_requests, requests.CLASSIFY_REQUESTS_SQL),
    "request_outcome_counts": (requests.request_outcome_counts, requests.REQUEST_OUTCOME_COUNTS_SQL),
    "lookup_batch": (requests.lookup_batch, requests.LOOKUP_BATCH_SQL),
    "unanswered_requests": (requests.unanswered_requests, requests.UNANSWERED_REQUESTS_SQL),
    "top_requested_keys": (requests.top_requested_keys, requests.TOP_REQUESTED_KEYS_SQL),
    "stream_monthly_panel": (panel_stream.stream_monthly_panel, panel_stream.STREAM_MONTHLY_PANEL_SQL),
    "request_counts_hourly": (lookup_stream.request_counts_hourly, lookup_stream.REQUEST_COUNTS_HOURLY_SQL),
    "stream_serving_store": (store_stream.stream_serving_store, store_stream.STREAM_SERVING_STORE_SQL),
    "stream_lookup_reports": (lookup_stream.stream_lookup_reports, lookup_stream.STREAM_LOOKUP_REPORTS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql_text = CASES[name]
    cols, rows = spark_rows(job(spark, data_dir))
    dcols, drows = duckdb_rows(data_dir, sql_text)
    assert cols == dcols
    assert len(rows) == len(drows)
    assert rows == drows
