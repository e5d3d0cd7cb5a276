"""Exactly-once ingestion of raw events and vendor exports into event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline import storage
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.numeric import nan_to_null
from tierline.functions.times import is_valid_time, truncate_to_week
from tierline.operators import exports, usage
from tierline.plans import inputs
from tierline.sources import schemas
from tierline.sources.incremental import (
    SubtotalLog,
    UpsertTable,
    read_parquet_recursive,
    read_or_empty,
)
from tierline.sources.tables import table_source
from tierline.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_REJECTION_REASON = f"""
    CASE WHEN company_id IS NULL THEN 'missing_company'
         WHEN event_time IS NULL THEN 'missing_time'
         WHEN NOT {is_valid_time("event_time")} THEN 'bad_time' END
"""
_EVENT_STORE_SCHEMA = """
    event_id bigint, company_id string, user_id string, event_name string,
    event_time timestamp_ntz, week_start date, duration_seconds double, received_at timestamp_ntz,
    batch_id bigint
"""
_EXPORT_COUNTS_SCHEMA = """
    company_id string, vendor string, landed_date date, line_count bigint, mapped_lines bigint,
    rejected_lines bigint, lines_with_duration bigint, first_event_time timestamp_ntz,
    last_event_time timestamp_ntz
"""


def _get_previously_landed_ids(
    batch_df: DataFrame, events_path: str, batch_id: int
) -> DataFrame:
    """Return event IDs written by earlier batches, within this batch's weeks and ID range."""
    spark = batch_df.sparkSession
    batch_bounds = aggregate(
        batch_df,
        weeks="collect_set(string(week_start))",
        low="min(event_id)",
        high="max(event_id)",
    ).first()
    batch_paths = storage.glob_paths(
        spark, f"{events_path}/week_start={{{','.join(batch_bounds.weeks)}}}/*"
    )
    previous_paths = [
        path for path in batch_paths if not path.endswith(f"/batch_id={batch_id}")
    ]
    existing_ids_df = read_parquet_recursive(
        spark, previous_paths, batch_df.select("event_id").schema
    )
    return existing_ids_df.filter(
        F.col("event_id").between(batch_bounds.low, batch_bounds.high)
    )


def stream_event_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write deduplicated product events to ``events`` by week, and invalid ones to ``quarantine``.

    Duplicates of an event are identical, so they fall in the same week partition. Each batch is
    therefore deduplicated only against its own weeks, however long ago the original arrived.
    """
    output_dir = output_dir or storage.make_unique_path(spark, "event-landing")
    events_path = f"{output_dir}/events"
    schema = StructType.fromDDL(_EVENT_STORE_SCHEMA)

    def write_events(events_df: DataFrame, batch_id: int) -> None:
        invalid_df = with_columns(events_df, reason=_REJECTION_REASON).filter(
            "reason IS NOT NULL"
        )
        storage.replace_partitions(invalid_df, f"{output_dir}/quarantine", "batch_id")

        valid_df = with_columns(
            usage.get_valid_events(events_df),
            duration_seconds=nan_to_null("duration_seconds"),
        ).selectExpr(*schema.names)
        deduped_df = valid_df.dropDuplicates(["event_id"])
        if storage.exists(spark, events_path):
            deduped_df = deduped_df.join(
                _get_previously_landed_ids(valid_df, events_path, batch_id),
                "event_id",
                "left_anti",
            )
        storage.replace_partitions(deduped_df, events_path, "week_start", "batch_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_events(with_columns(batch_df, batch_id=f"{batch_id}L"), batch_id)
        finally:
            batch_df.unpersist()

    source = table_source(spark, data_dir, schemas.PRODUCT_EVENTS.requiring("event_id"))
    run_stream(
        source.stream(pace.files_per_batch), [source], process_batch, output_dir, pace
    )
    return (
        read_or_empty(spark, events_path, schema)
        .selectExpr(*schema.names)
        .drop("batch_id")
    )


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append both vendors' parseable lines to ``events`` and maintain daily counts of all lines."""
    output_dir = output_dir or storage.make_unique_path(spark, "export-ingest")
    settings = inputs.load_connector_settings(spark, data_dir)
    time_range_aggs = {"first_event_time": "min", "last_event_time": "max"}
    subtotal_log = SubtotalLog(
        f"{output_dir}/subtotals", exports.DAILY_COUNT_KEYS, combine=time_range_aggs
    )
    daily_counts_table = UpsertTable(
        f"{output_dir}/daily_tally",
        StructType.fromDDL(_EXPORT_COUNTS_SCHEMA),
        exports.DAILY_COUNT_KEYS,
        f"unix_date({truncate_to_week('landed_date')})",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = exports.parse_lines_with_duration(batch_df, settings).selectExpr(
            *exports.EVENT_COLUMNS, "duration_seconds", "vendor", "landed_at"
        )
        parsed_df.persist()
        try:
            mapped_df = with_columns(
                parsed_df.filter(exports.IS_MAPPED), batch_id=f"{batch_id}L"
            )
            storage.replace_partitions(mapped_df, f"{output_dir}/events", "batch_id")
            daily_counts_table.upsert(
                subtotal_log.add(batch_id, exports.count_daily_lines(parsed_df))
            )
        finally:
            parsed_df.unpersist()

    source = table_source(
        spark, data_dir, schemas.VENDOR_EXPORTS.requiring("landed_at")
    )
    run_stream(
        source.stream(pace.files_per_batch), [source], process_batch, output_dir, pace
    )
    return daily_counts_table.read(spark)
