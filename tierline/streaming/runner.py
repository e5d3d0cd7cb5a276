"""Run streaming queries that write their micro-batches through ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierline.sources.tables import ParquetSource


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    "15 minutes", it polls for new files at that interval until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    sources: Sequence[ParquetSource],
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run a streaming query until it terminates, checkpointing to ``output_dir/checkpoint``.

    If a file in ``sources`` is missing a required column, the query fails before processing it.
    """

    def validate_new_files() -> None:
        for source in sources:
            source.read()

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validate_new_files()
        process_batch(batch_df, batch_id)

    validate_new_files()
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(validate_and_process_batch)
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
