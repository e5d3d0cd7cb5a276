"""Write a corpus to token id files in ``doc_id`` order, and read them back.

A directory contains ``plane_format`` files and a ``manifest`` table that lists them in order. Each
task attempt uses unique file names, and only successful tasks are recorded in the manifest, so
orphaned files from a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import urlsplit

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.llm.corpus import select_keyed_texts, map_batches, materialize
from tierline.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tierline.llm.texts import mark_run_starts
from tierline.llm.tokenizing import broadcast_tokenizer, ids_as_binary

IDS_PER_FILE = 2**27

_IDS_PER_READ = 2**20


def _to_absolute_path(path: str) -> str:
    return path if urlsplit(path).scheme else os.path.abspath(path)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must be a new directory accessible to every executor through ``pyarrow.fs``. A task
    rolls over to a new file after ``ids_per_file`` ids; documents never span files. A null or empty
    text is written as just ``end_id``. Rows with duplicate ids are all written, ordered by text
    checksum. Rows with a null id are dropped, and empty input produces an empty manifest.
    """
    spark, path = docs.sparkSession, _to_absolute_path(path)
    if storage.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_files(batches):
        filesystem, directory = fs.FileSystem.from_uri(path)
        partition_id = TaskContext.get().partitionId()
        chunks = tokenizer.value.encode_documents(batches, end_id)
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"ids-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.planes"
            filesystem.create_dir(directory)
            with filesystem.open_output_stream(f"{directory}/{file_name}") as stream:
                writer = PlaneWriter(stream, layout)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_ids >= ids_per_file:
                        break
                writer.finish()
            yield [partition_id], [file_index], [file_name], [writer.n_ids]

    sort_cols = ("doc_id", "text_key")
    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    written_files = map_batches(
        sorted_texts, write_files, "part int, number int, file string, n_ids long"
    )
    # The unpartitioned window is cheap because there is only one row per file.
    manifest = materialize(written_files, "token-files").selectExpr(
        "file", "sum(n_ids) OVER (ORDER BY part, number) - n_ids AS start", "n_ids"
    )
    manifest.write.parquet(f"{path}/manifest")


def _iter_documents(reader: PlaneReader, file_start: int) -> Iterator[tuple]:
    chunk_starts = np.flatnonzero(
        mark_run_starts(reader.offsets[:-1] // _IDS_PER_READ)
    ).tolist()
    for start, stop in pairwise([*chunk_starts, len(reader.doc_ids)]):
        offsets = reader.offsets[start : stop + 1]
        ids = ids_as_binary(
            reader.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )
        yield reader.doc_ids[start:stop], file_start + offsets[:-1], ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and packed 32-bit ``ids``."""
    path = _to_absolute_path(path)

    def read_files(batches):
        filesystem, directory = fs.FileSystem.from_uri(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{directory}/{entry['file']}") as stream:
                yield from _iter_documents(PlaneReader(stream), entry["start"])

    manifest = spark.read.parquet(f"{path}/manifest")
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return map_batches(
        partitioned_manifest, read_files, "doc_id long, start long, ids binary"
    )
