"""Input datasets, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.session import configure

SCHEMAS = {
    "raw_user_events": """
        event_id bigint, user_id string, session_id string, event_type string, properties string,
        region string, amount decimal(10,2), created_at timestamp, ingested_at timestamp""",
    "topic_records": """
        topic string, partition_no int, record_offset bigint, record_key binary,
        record_value binary, record_ts timestamp""",
    "cdc_records": """
        topic string, partition_no int, record_offset bigint, record_key string,
        record_value string, record_ts timestamp""",
    "sheet_values": """
        fetch_id bigint, spreadsheet_id string, worksheet string, cell_range string,
        major_dimension string, cell_values array<array<string>>, fetched_at timestamp""",
    "daily_loads": """
        record_id bigint, status string, amount decimal(10,2), event_date date,
        loaded_at timestamp""",
    "raw_users": """
        user_id string, email string, updated_at timestamp, erasure_requested_at timestamp,
        loaded_at timestamp""",
    "legacy_orders": """
        order_id bigint, customer_ref string, region string, category string, product_id bigint,
        status string, order_amount decimal(10,2), item_count int, discount_pct string,
        order_time string, clerk_note string""",
    "migrated_orders": """
        order_id bigint, user_id string, region string, category string, product_id bigint,
        status string, order_amount decimal(10,2), item_count int, discount_pct int,
        ordered_at timestamp, channel string""",
    "lake_files": """
        file_path string, size_bytes bigint, modified_at timestamp, storage_class string,
        committed_at timestamp, removed_at timestamp""",
    "catalog_tables": """
        table_id bigint, catalog_name string, schema_name string, table_name string,
        entity_type string, table_format string, table_path string, is_gdpr_model boolean,
        retention string,
        column_meta array<struct<
            column_name: string, data_type: string, is_gdpr_column: boolean,
            gdpr_column_type: string, previous_column_name: string, previous_column_type: string>>,
        migrated_from string, added_columns array<string>, deleted_columns array<string>""",
    "tender_mails": """
        tender_id bigint, received_at timestamp, customer_id string, crm_provider string,
        currency string, opportunity_name string, close_date string, stage_name string,
        pricebook_id string, raw_mail binary, extraction_json string,
        reviewed_items array<struct<
            source_line: string, normalized_name: string, qty: double, unit: string,
            sku: string>>""",
    "product_catalog": """
        sku string, product_name string, unit string, active boolean,
        pricebook_entries array<struct<pricebook_id: string, list_price: double>>""",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Approximate micro-batch input size per cluster core.
BATCH_BYTES_PER_CORE = 1024**3


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(dataset_path(data_dir, name))
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset in place as a stream, with micro-batches sized to the cluster."""
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    # A file stream requires a directory or a glob. The brace glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark)).parquet(
        path_glob
    )


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
