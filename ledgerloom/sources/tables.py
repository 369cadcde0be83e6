"""Source tables, each stored as a `<name>.parquet` file or directory in the source directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "update_pages": """
        file_name string, partition_key bigint, invocation_id string, page_no int,
        after_migration_id bigint, after_record_time string, landed_at timestamp_ntz,
        response string""",
    "file_registrations": "registration_id bigint, file_name string, registered_at timestamp_ntz",
    "raw_updates": """
        update_id string, migration_id bigint, record_time timestamp_ntz, update_json string,
        inserted_timestamp timestamp_ntz, invocation_id string""",
    "ledger_events": """
        event_id string, update_id string, migration_id bigint, record_time timestamp_ntz,
        effective_at timestamp_ntz, event_index bigint, is_root_event boolean, choice string,
        contract_id string, event_json string, modified_timestamp timestamp_ntz""",
    "status_polls": "poll_id bigint, poll_kind string, polled_at timestamp_ntz, response string",
    "address_labels": """
        labels_combined_id string, blockchain string, address string, creator string,
        label_type string, label_subtype string, address_name string, project_name string,
        is_deleted boolean, inserted_timestamp timestamp_ntz, modified_timestamp timestamp_ntz""",
    "native_prices": """
        price_id bigint, price_hour timestamp_ntz, blockchain string, asset_id string,
        symbol string, asset_name string, decimals int, price decimal(18,4), is_imputed boolean,
        is_deprecated boolean, modified_timestamp timestamp_ntz""",
    "native_assets": """
        asset_row_id bigint, asset_id string, blockchain string, symbol string, asset_name string,
        decimals int, is_deprecated boolean, modified_timestamp timestamp_ntz""",
}


def source_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table."""
    return f"{source_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        source_path(source_dir, table_name)
    )
