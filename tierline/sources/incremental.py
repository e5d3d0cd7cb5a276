"""Plain Parquet tables that are updated incrementally, one batch at a time.

All table types use Spark's dynamic partition overwrite, so a batch only touches the partitions
that it has rows for, and replaying a batch is idempotent. Each table assumes a single writer.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tierline import storage
from tierline.functions.frames import aggregate, with_columns
from tierline.functions.times import truncate_to_week
from tierline.operators.lookup import join_lookup

# A log partition is compacted once it holds this many batches.
MAX_BATCHES = 16

_PARTITION_FIELD = StructField("part", IntegerType())


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return read_parquet_recursive(spark, [], schema)


def read_parquet_recursive(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read all Parquet files at or below ``paths`` without listing sibling directories."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return spark.createDataFrame([], schema).limit(0)


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` by key, keeping the columns of ``updates_df``."""
    return updates_df.unionByName(
        existing_df.join(updates_df, list(keys), "left_anti").selectExpr(
            *updates_df.columns
        )
    )


def _swap_partitions(df: DataFrame, table_dir: str) -> None:
    """Overwrite partitions of ``table_dir/current`` with rows derived from those partitions.

    The rows are fully staged first, and a journal records whether the swap has finished. If the
    writer fails mid-swap, no data is lost: the next writer retries the swap.
    """
    spark = df.sparkSession
    storage.write_parquet(df, f"{table_dir}/staged")
    storage.write_json(spark, f"{table_dir}/journal.json", {"swap_pending": True})
    _finish_pending_swap(spark, table_dir, df.drop(_PARTITION_FIELD.name).schema)


def _finish_pending_swap(
    spark: SparkSession, table_dir: str, schema: StructType
) -> None:
    journal_path = f"{table_dir}/journal.json"
    if not storage.exists(spark, journal_path):
        return
    try:
        swap_pending = storage.read_json(spark, journal_path)["swap_pending"]
    except json.JSONDecodeError:
        # The journal is only written before or after a swap, so a partial write is safe to ignore.
        swap_pending = False
    if swap_pending:
        staged_df = read_or_empty(
            spark, f"{table_dir}/staged", StructType([*schema, _PARTITION_FIELD])
        )
        storage.replace_partitions(
            staged_df, f"{table_dir}/current", _PARTITION_FIELD.name
        )
        storage.write_json(spark, journal_path, {"swap_pending": False})


@dataclass(frozen=True)
class BatchLog:
    """A partitioned log under ``folder/current``, where each batch writes only its own rows.

    Before a batch is appended, partitions that have reached ``max_batches`` are compacted with
    ``merge``, which reduces them to fewer, equivalent rows. Compacted batches cannot be replayed,
    so batches must arrive in order, as they do in a stream. ``max_batches=None`` disables
    compaction.
    """

    folder: str
    partition: str
    merge: Callable[[DataFrame], DataFrame]
    max_batches: int | None = MAX_BATCHES

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read and merge the rows of all batches."""
        return self.merge(
            read_parquet_recursive(spark, self._paths(spark, "*"), schema)
        )

    def append(
        self, batch_id: int, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Append a batch. Return its rows and other batches' rows in its partitions, if any."""
        spark = batch_df.sparkSession
        schema = batch_df.schema
        batch_suffix = f"/batch_id={batch_id}"
        _finish_pending_swap(spark, self.folder, schema)
        self._compact(spark, schema, batch_id)
        entries_df = with_columns(
            batch_df, part=self.partition, batch_id=f"{batch_id}L"
        )
        storage.replace_partitions(
            entries_df, f"{self.folder}/current", _PARTITION_FIELD.name, "batch_id"
        )
        batch_paths = self._paths(spark, f"*{batch_suffix}")
        partition_values = ",".join(
            path.removesuffix(batch_suffix).rpartition("=")[2] for path in batch_paths
        )
        other_paths = set(
            self._paths(spark, f"{{{partition_values}}}/{{batch_id=,part-}}*")
        ) - set(batch_paths)
        existing_df = (
            read_parquet_recursive(spark, sorted(other_paths), schema)
            if other_paths
            else None
        )
        return read_parquet_recursive(spark, batch_paths, schema), existing_df

    def _paths(self, spark: SparkSession, pattern: str) -> list[str]:
        return storage.glob_paths(
            spark, f"{self.folder}/current/{_PARTITION_FIELD.name}={pattern}"
        )

    def _compact(self, spark: SparkSession, schema: StructType, batch_id: int) -> None:
        """Compact partitions the previous batch filled, unless this batch already wrote to them."""
        if self.max_batches is None:
            return
        paths_to_compact = []
        for previous_batch_path in self._paths(spark, f"*/batch_id={batch_id - 1}"):
            partition_path = previous_batch_path.rpartition("/")[0]
            batch_paths = storage.glob_paths(spark, f"{partition_path}/batch_id=*")
            if (
                len(batch_paths) >= self.max_batches
                and f"{partition_path}/batch_id={batch_id}" not in batch_paths
            ):
                paths_to_compact.append(partition_path)
        if paths_to_compact:
            merged_df = self.merge(
                read_parquet_recursive(spark, paths_to_compact, schema)
            )
            cast_columns = [
                F.col(column.name).cast(column.dataType.simpleString())
                for column in schema
            ]
            _swap_partitions(
                with_columns(merged_df.select(cast_columns), part=self.partition),
                self.folder,
            )


@dataclass(frozen=True)
class SubtotalLog:
    """A log of per-batch partial aggregates, from which any key's totals can be recomputed.

    Aggregations that accept arbitrarily late data can never evict their state. Storing it here,
    partitioned by week of the last key column, means inactive weeks cost neither memory nor reads.

    Each batch has one row per combination of ``keys`` and ``details``. The remaining columns are
    summed across batches, unless ``combine`` maps them to another aggregate function.
    """

    folder: str
    keys: Sequence[str]
    details: Sequence[str] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    max_batches: int | None = MAX_BATCHES

    def add(self, batch_id: int, subtotals_df: DataFrame) -> DataFrame:
        """Append a batch and return the subtotals for its keys, aggregated across all batches."""
        partition_expr = f"unix_date({truncate_to_week(self.keys[-1])})"
        batch_log = BatchLog(self.folder, partition_expr, self._merge, self.max_batches)
        batch_df, existing_df = batch_log.append(batch_id, subtotals_df)
        if existing_df is None:
            return batch_df
        batch_keys_df = batch_df.select(*self.keys).distinct()
        grain = [*self.keys, *self.details]
        matched_df = join_lookup(
            existing_df, batch_keys_df, self.keys, spread_by=grain, how="left_semi"
        )
        return self._merge(batch_df.unionByName(matched_df))

    def _merge(self, subtotals_df: DataFrame) -> DataFrame:
        grain = [*self.keys, *self.details]
        measures = [name for name in subtotals_df.columns if name not in grain]
        return aggregate(
            subtotals_df.groupBy(*grain),
            **{name: f"{self.combine.get(name, 'sum')}({name})" for name in measures},
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table under ``folder/current`` with one row per key, partitioned by a key expression."""

    folder: str
    schema: StructType
    keys: Sequence[str]
    partition: str

    def read(
        self, spark: SparkSession, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        paths = storage.glob_paths(
            spark, f"{self.folder}/current/{_PARTITION_FIELD.name}={partition_glob}"
        )
        return read_parquet_recursive(spark, paths, self.schema)

    def parts_of(self, keys_df: DataFrame) -> list[int]:
        """Return the distinct partition values for the given keys."""
        return [
            value
            for (value,) in keys_df.selectExpr(self.partition).distinct().collect()
        ]

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        spark = updates_df.sparkSession
        updates_df = updates_df.selectExpr(*self.schema.names)
        self.recover(spark)
        if not storage.exists(spark, f"{self.folder}/current"):
            initial_df = with_columns(updates_df, part=self.partition)
            storage.replace_partitions(
                initial_df, f"{self.folder}/current", _PARTITION_FIELD.name
            )
            return
        updates_df = storage.checkpoint(updates_df)
        merged_df = upsert_rows(
            self.read(spark, self.parts_of(updates_df)), updates_df, self.keys
        )
        _swap_partitions(with_columns(merged_df, part=self.partition), self.folder)

    def recover(self, spark: SparkSession) -> None:
        """Finish the swap of staged partitions, if one is pending."""
        _finish_pending_swap(spark, self.folder, self.schema)
