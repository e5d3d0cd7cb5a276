"""Queries that run each corpus operator with production settings on a data directory.

For operators with large outputs, the query returns sizes and checksums instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tierline import storage
from tierline.llm import byte_bpe, packing, sharding, simhash, suffix_dedup, token_files
from tierline.llm.exact_dedup import DigestIndex
from tierline.llm.quality_classifier import QualityClassifier
from tierline.llm.quality_rules import apply_quality_rules
from tierline.llm.tokenizing import TOKEN_ID, tokenizer_file
from tierline.llm.toxicity import score_toxicity, train_toxicity

N_SHARDS = 16

# Selects the 20% of documents whose labels are held out for classifier evaluation.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

_ID_BYTES = TOKEN_ID.itemsize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return QualityClassifier.train(docs).score(docs)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, ignoring whitespace, using a new digest index."""
    index = DigestIndex(spark, storage.make_unique_path(spark, "digest-index"))
    return index.ingest(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate substrings of 200 bytes or more."""
    return suffix_dedup.find_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def feistel_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards, balanced by row count."""
    sharded_df = sharding.assign_shards(read_documents(spark, data_dir), N_SHARDS)
    text_bytes = "binary(coalesce(document.text, ''))"
    return sharded_df.selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def perplexity_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("text_key")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of three-word shingles, with a Hamming radius of 2."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def string_kernel_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a model trained on the ``labels`` table, excluding held-out rows."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(f"NOT {HELD_OUT}")
    return score_toxicity(docs, train_toxicity(docs, labels)).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level BPE tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


def cost_balanced_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    pieces_df = packing.explode_pieces(
        training_sequences(read_documents(spark, data_dir))
    )
    return pieces_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's byte-level BPE token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded_df = byte_bpe.encode_documents(read_documents(spark, data_dir), vocabulary)
    return byte_bpe.decode_documents(encoded_df, vocabulary).selectExpr(
        "doc_id",
        f"length(ids) div {_ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_plane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token id files, then read them back and summarize each document."""
    path = storage.make_unique_path(spark, "token-ids")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(
        docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return token_files.read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {_ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
