"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from ferry.plans import jobs
from ferry.plans import reference_sql as R

from reference import bag, duckdb_rows

CASES = [
    (jobs.discover_tables, R.DISCOVERED_TABLES_SQL),
    (jobs.discover_columns, R.DISCOVERED_COLUMNS_SQL),
    (jobs.keyless_base_tables, R.KEYLESS_BASE_TABLES_SQL),
    (jobs.primary_key_columns, R.PRIMARY_KEY_COLUMNS_SQL),
    (jobs.load_final_state, R.FINAL_LOAD_STATES_SQL),
    (jobs.load_history_by_target, R.LOAD_HISTORY_SQL),
    (jobs.target_freshness, R.TARGET_FRESHNESS_SQL),
    (jobs.read_deliveries_checked, R.DELIVERY_SUMMARY_SQL),
    (jobs.extract_key_batches, R.STORED_KEY_BATCHES_SQL),
    (jobs.orders_key_range_batches, R.ORDER_KEY_BATCHES_SQL),
    (jobs.orders_totalprice_decimal_fit, R.ORDER_PRICE_OVERFLOW_SQL),
    (jobs.conversations_role_map_collisions, R.ROLE_MAP_COLLISIONS_SQL),
    (jobs.conform_intervals, R.HOLD_SECONDS_SQL),
    (jobs.orders_content_fingerprint, R.ORDER_CONTENT_FINGERPRINT_SQL),
    (jobs.daily_counts_map_json, R.DAILY_COUNTS_SQL),
    (jobs.pending_batches_after_stop, R.PENDING_BATCHES_SQL),
    (jobs.conform_and_append_lineitem, R.LINEITEM_CONFORMED_SQL),
    (jobs.not_null_violations, R.NOT_NULL_VIOLATIONS_SQL),
    (jobs.batch_key_conflicts, R.BATCH_KEY_CONFLICTS_SQL),
    (jobs.fit_decimal_tiers, R.DECIMAL_TIERS_SQL),
    (jobs.source_type_map, R.SOURCE_TYPE_MAP_SQL),
    (jobs.plan_migration, R.MIGRATION_PLAN_SQL),
    (jobs.type_inventory_by_dataset, R.TYPE_INVENTORY_SQL),
    (jobs.unloadable_columns_by_table, R.UNLOADABLE_COLUMNS_SQL),
    (jobs.check_loadable, R.REJECTED_ROWS_SQL),
    (jobs.reject_summary, R.REJECT_SUMMARY_SQL),
    (jobs.keep_latest_per_key, R.LATEST_PER_KEY_SQL),
    (jobs.redelivery_report, R.REDELIVERIES_SQL),
    (jobs.sync_append_targets, R.APPEND_TARGETS_SQL),
    (jobs.sync_full_refresh_targets, R.FULL_REFRESH_TARGETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = bag(job(spark, data_dir).collect())
    want = bag(duckdb_rows(data_dir, sql))
    assert got == want
