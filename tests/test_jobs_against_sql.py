"""Compare each SQL-expressible job against its DuckDB reference query on the same datasets."""

import pytest

from lakewright.plans.analytics import profiles, sales
from lakewright.plans.analytics import sql as analytics_sql
from lakewright.plans.governance import checks, privacy, retention
from lakewright.plans.governance import sql as governance_sql
from lakewright.plans.ingestion import changes, sheets
from lakewright.plans.ingestion import sql as ingestion_sql
from lakewright.plans.migration import cutover, reconciliation
from lakewright.plans.migration import sql as migration_sql
from lakewright.plans.modeling import daily_model, snapshots, strategies
from lakewright.plans.modeling import sql as modeling_sql
from lakewright.plans.realtime import sequences, topics
from lakewright.plans.realtime import sql as realtime_sql
from lakewright.plans.retrieval import answering, indexing, vector_search
from lakewright.plans.retrieval import sql as retrieval_sql
from lakewright.plans.storage import audits, formats, layouts, zones
from lakewright.plans.storage import sql as storage_sql
from lakewright.plans.tenders import intake, mapping, quoting, reviews
from lakewright.plans.tenders import sql as tenders_sql
from tests.support import assert_same_rows, run_sql

JOBS_AND_SQL = [
    (changes.cdc_lake_landing, ingestion_sql.LANDED_CHANGES_SQL),
    (changes.cdc_decode_changes, ingestion_sql.DECODED_CHANGES_SQL),
    (changes.cdc_state_as_of, ingestion_sql.STATE_BEFORE_APRIL_SQL),
    (changes.cdc_stream_upsert, ingestion_sql.CURRENT_PAYMENTS_SQL),
    (changes.cdc_daily_snapshots, ingestion_sql.DAILY_PAYMENTS_SQL),
    (changes.cdc_schema_changes, ingestion_sql.SCHEMA_HISTORY_SQL),
    (changes.cdc_row_history, ingestion_sql.ROW_VERSIONS_SQL),
    (changes.cdc_log_gaps, ingestion_sql.LOG_GAPS_SQL),
    (changes.cdc_evolving_replicas, ingestion_sql.REPLICA_CELLS_SQL),
    (sheets.sheet_raw_landing, ingestion_sql.LATEST_RESPONSES_SQL),
    (sheets.sheet_jsonl_export, ingestion_sql.EXPORTED_FIELDS_SQL),
    (sheets.sheet_packed_export, ingestion_sql.PACKED_ROWS_SQL),
    (sheets.sheet_payload_unpack, ingestion_sql.UNPACKED_ROWS_SQL),
    (sheets.sheet_typed_table, ingestion_sql.TYPED_BUDGET_SQL),
    (sequences.stream_dedup_events, realtime_sql.DEDUPLICATED_EVENTS_SQL),
    (sequences.stream_running_count, realtime_sql.RUNNING_COUNTS_SQL),
    (sequences.stream_count_windows, realtime_sql.COUNT_WINDOWS_SQL),
    (sequences.stream_ordered_by_user, realtime_sql.ORDERED_EVENTS_SQL),
    (topics.stream_validate_events, realtime_sql.PAYLOAD_VALIDATION_SQL),
    (topics.stream_exactly_once_relay, realtime_sql.RELAYED_EVENTS_SQL),
    (topics.stream_publish_events, realtime_sql.PUBLISHED_RECORDS_SQL),
    (topics.stream_flatten_tags, realtime_sql.EVENT_TAGS_SQL),
    (topics.stream_catalog_enrich, realtime_sql.ENRICHED_PURCHASES_SQL),
    (topics.event_schema_drift, realtime_sql.SCHEMA_DRIFT_SQL),
    (audits.audit_largest_tables, storage_sql.LARGEST_TABLES_SQL),
    (audits.table_storage_inventory, storage_sql.TABLE_INVENTORY_SQL),
    (audits.small_file_report, storage_sql.SMALL_FILE_FOLDERS_SQL),
    (audits.file_lifecycle_report, storage_sql.LIFECYCLE_ACTIONS_SQL),
    (audits.vacuum_candidates, storage_sql.UNUSED_FILES_SQL),
    (audits.table_restore_points, storage_sql.RESTORE_POINTS_SQL),
    (formats.columnar_format_export, storage_sql.EXPORT_TOTALS_SQL),
    (formats.gzip_text_archive, storage_sql.RESTORED_ARCHIVES_SQL),
    (layouts.events_partitioned_write, storage_sql.PARTITION_TOTALS_SQL),
    (zones.lake_zones_refresh, storage_sql.CURATED_EVENTS_SQL),
    (profiles.key_skew_profile, analytics_sql.TOP_KEY_VALUES_SQL),
    (profiles.topic_partition_load, analytics_sql.PARTITION_LOAD_SQL),
    (profiles.late_event_report, analytics_sql.LATE_EVENTS_SQL),
    (profiles.watermark_delay_losses, analytics_sql.WATERMARK_DROPS_SQL),
    (sales.sales_count_by_region, analytics_sql.SALES_PER_REGION_SQL),
    (sales.avg_sales_by_product, analytics_sql.MEAN_SALE_PER_PRODUCT_SQL),
    (sales.date_dimension_filter, analytics_sql.WEEKEND_AND_MONTH_END_ORDERS_SQL),
    (daily_model.user_events_daily_model, modeling_sql.EVENTS_MODEL_SQL),
    (snapshots.snapshot_daily_run, modeling_sql.NIGHTLY_SNAPSHOTS_SQL),
    (snapshots.snapshot_full_refresh, modeling_sql.REFRESHED_SNAPSHOT_SQL),
    (snapshots.snapshot_history_backfill, modeling_sql.MONTH_OF_SNAPSHOTS_SQL),
    (snapshots.snapshot_late_lookback, modeling_sql.LOOKBACK_SNAPSHOTS_SQL),
    (strategies.events_incremental_append, modeling_sql.APPENDED_EVENTS_SQL),
    (strategies.events_insert_overwrite, modeling_sql.RELOADED_EVENTS_SQL),
    (strategies.users_incremental_merge, modeling_sql.MERGED_USERS_SQL),
    (strategies.records_merge_with_predicate, modeling_sql.MERGED_RECORDS_SQL),
    (cutover.orders_monthly_backfill, migration_sql.BACKFILLED_MONTHS_SQL),
    (cutover.migrate_legacy_columns, migration_sql.MIGRATED_COLUMNS_SQL),
    (cutover.migration_metadata_report, migration_sql.COLUMN_CHANGES_SQL),
    (cutover.blue_green_publish, migration_sql.RELEASE_OUTCOMES_SQL),
    (reconciliation.migration_reconcile, migration_sql.DISCREPANCIES_SQL),
    (reconciliation.reconcile_summary, migration_sql.RECONCILIATION_COUNTS_SQL),
    (reconciliation.reconcile_column_mismatches, migration_sql.COLUMN_MISMATCHES_SQL),
    (reconciliation.reconcile_sample, migration_sql.SAMPLED_PAIRS_SQL),
    (reconciliation.reconcile_aggregates, migration_sql.COMPARED_TOTALS_SQL),
    (reconciliation.reconcile_domains, migration_sql.COMPARED_DOMAINS_SQL),
    (reconciliation.reconcile_full_diff, migration_sql.SURPLUS_ROWS_SQL),
    (checks.check_not_null, governance_sql.MISSING_VALUES_SQL),
    (checks.check_unique_load_keys, governance_sql.DUPLICATE_LOAD_KEYS_SQL),
    (checks.check_accepted_values, governance_sql.UNKNOWN_EVENT_TYPES_SQL),
    (checks.check_relationships, governance_sql.ORPHANS_SQL),
    (checks.check_assertions, governance_sql.FAILED_RULES_SQL),
    (privacy.gdpr_tags, governance_sql.PRIVACY_TAGS_SQL),
    (privacy.gdpr_erase, governance_sql.ERASED_COUNTS_SQL),
    (privacy.redact_pii, governance_sql.REDACTED_DOCUMENTS_SQL),
    (retention.retention_tags, governance_sql.RETENTION_TAGS_SQL),
    (retention.retention_enforce, governance_sql.EXPIRED_COUNTS_SQL),
    (retention.retention_delete, governance_sql.RETAINED_ORDERS_SQL),
    (intake.validate_extraction, tenders_sql.REPLY_VALIDATION_SQL),
    (intake.extraction_metrics, tenders_sql.MONTHLY_F1_SQL),
    (mapping.catalog_candidates, tenders_sql.LEXICAL_CANDIDATES_SQL),
    (mapping.catalog_hybrid_candidates, tenders_sql.FUSED_CANDIDATES_SQL),
    (mapping.map_eligible_items, tenders_sql.ELIGIBLE_CHOICES_SQL),
    (mapping.review_queue, tenders_sql.LOW_CONFIDENCE_OPTIONS_SQL),
    (mapping.mapping_confidence_histogram, tenders_sql.CONFIDENCE_HISTOGRAM_SQL),
    (quoting.quote_payloads, tenders_sql.QUOTE_LINES_SQL),
    (reviews.mapping_golden_regression, tenders_sql.ACCURACY_BY_CONFIDENCE_SQL),
    (answering.assemble_context, retrieval_sql.CONTEXTS_SQL),
    (indexing.chunk_documents, retrieval_sql.CHUNKS_SQL),
    (vector_search.semantic_search, retrieval_sql.NEAREST_TO_TOPICS_SQL),
    (vector_search.retrieval_metrics, retrieval_sql.RELEVANCE_AT_TEN_SQL),
]


@pytest.mark.parametrize(
    "job, sql", JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir).toArrow(), run_sql(sql, data_dir))
