"""The Spark side that all corpus operators share: keys, intermediate tables and Python tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierline import storage
from tierline.session import distribute_package

# Names a document in a join. The checksum tells apart different texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_key"]

Task = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def column(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """A document's text, empty where it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_with_key(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """``DOCUMENT_KEY`` and the given columns, for every row that has an id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("text_key"),
        *(value.alias(name) for name, value in columns.items()),
    )


def select_keyed_texts(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """``keyed``, with the text as UTF-8 bytes."""
    return select_with_key(docs, text=text_or_empty().cast("binary"), **columns)


def filter_kept_documents(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """The rows of ``docs``, unchanged, that an operator's verdicts mark as ``kept``.

    With ``once``, only one of the rows that repeat both id and text stays.
    """
    # Keys are small beside texts, so a task holds its keys and lets the texts pass unsorted.
    winners = verdicts.where("kept").select(DOCUMENT_KEY).hint("shuffle_hash")
    rows = select_with_key(docs, row=F.struct("*")).join(
        winners, DOCUMENT_KEY, "left_semi"
    )
    if once:
        copies = Window.partitionBy(DOCUMENT_KEY).orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        rows = rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return rows.select("row.*")


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute ``frame`` once, as a table in the shared folder, where it outlives executors."""
    spark = frame.sparkSession
    path = storage.make_unique_path(spark, purpose)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def materialize_once(
    spark: SparkSession, build: Callable[[], DataFrame], folder: str
) -> DataFrame:
    """The table that an earlier run finished in ``folder``, or else the one that ``build`` gives.

    Each attempt writes to a new place, so what a stopped one left is neither read nor replaced.
    """
    if finished := storage.glob_paths(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(min(finished).removesuffix("/_SUCCESS"))
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    build().write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def make_batch_builder(
    schema: str | StructType,
) -> Callable[[Sequence], pa.RecordBatch]:
    """A function that makes a batch from Arrow arrays, NumPy arrays or lists, one per column."""
    fields = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(kind)
                if isinstance(values, pa.Array)
                else pa.array(values, kind)
            )
            for values, kind in zip(columns, fields.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=fields)

    return to_batch


def map_batches(frame: DataFrame, task: Task, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for a task that yields each batch as columns in the order of ``schema``."""
    distribute_package(frame.sparkSession)
    to_batch = make_batch_builder(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, task(batches))
        pa.default_memory_pool().release_unused()

    run.__name__ = task.__name__
    return frame.mapInArrow(run, schema)
