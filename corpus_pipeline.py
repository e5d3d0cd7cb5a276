"""Build training sequences from raw documents: quality filtering, three dedup passes, and packing.

Each stage's output is materialized to shared storage and read back by the next, so losing an
executor recomputes at most part of one stage. Every stage drops rows with a null id, treats null
text as empty, and returns no rows for empty input. All but the last preserve the other columns.
"""

import argparse
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import storage
from tierline.llm.corpus import column, filter_kept_documents, materialize_once
from tierline.llm.exact_dedup import DigestIndex
from tierline.llm.packing import explode_pieces
from tierline.llm.quality_rules import apply_quality_rules
from tierline.llm.queries import read_documents, training_sequences
from tierline.llm.simhash import find_near_duplicates
from tierline.llm.suffix_dedup import remove_repeats
from tierline.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_kept_documents(docs, apply_quality_rules(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id."""
    index = DigestIndex(spark, storage.make_unique_path(spark, "digest-index"))
    return filter_kept_documents(docs, index.ingest(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, radius=2), once=True
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate spans of 200+ bytes. Rows left empty are retained."""
    if "n_chars" not in docs.columns:
        return remove_repeats(docs)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    deduped_df = remove_repeats(docs.drop("n_chars")).withColumn("n_chars", n_chars)
    return deduped_df.select(*map(column, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row of token ids per packed document piece. Empty text yields one EOS token."""
    return explode_pieces(training_sequences(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``.

    Stage outputs are written to ``work_dir``, which defaults to a new path in shared storage. A
    rerun with the same ``work_dir`` and input file names resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    work_dir = work_dir or storage.make_unique_path(spark, "corpus-pipeline")
    input_key = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()[:16]
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{input_key}/{name}"
        docs = materialize_once(spark, partial(stage, spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="a data folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work", help="a shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    pieces_df = run(build_session(), args.input, args.work)
    pieces_df.write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
