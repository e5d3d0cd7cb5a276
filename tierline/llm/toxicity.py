"""Document toxicity scoring with a subsequence-kernel support vector machine (SVM).

The kernel matches insults despite inserted letters, dots or spaces (see ``string_kernel``). With
Nyström landmarks the model is a weighted list of a few hundred words, so scoring is one pass
over the corpus without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.llm.corpus import (
    DOCUMENT_KEY,
    select_with_key,
    map_batches,
    materialize,
    text_or_empty,
)
from tierline.llm.sentence_svm import SentenceSvm, SvmSettings
from tierline.llm.texts import iter_chunks
from tierline.operators.lookup import join_lookup

TRAINING_DOCUMENTS_PER_CLASS = 3_000
TRAINING_BYTES_PER_CLASS = 4 * 2**20

_CHUNK_BYTES = 4 * 2**20


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_with_key(docs, text=F.make_valid_utf8(text_or_empty()))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts in hash order, up to ``max_documents`` and ``max_bytes`` per class."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "boolean(toxic) AS toxic"
    )
    doc_labels = aggregate(valid_labels.groupBy("doc_id"), toxic="max(toxic)")
    sizes = (
        _select_utf8_texts(docs)
        .selectExpr(*DOCUMENT_KEY, "octet_length(text) AS size")
        .distinct()
    )
    labelled = join_lookup(sizes, doc_labels, ["doc_id"], ["text_key"], "inner")
    labelled = materialize(
        with_columns(labelled, draw="xxhash64(doc_id, text_key)"), "labelled-sizes"
    )

    def sample_class(class_filter: str) -> DataFrame:
        eligible = labelled.filter(f"{class_filter} AND size <= {max_bytes}")
        candidates = eligible.orderBy("draw").limit(max_documents)
        return with_columns(candidates, total="sum(size) OVER (ORDER BY draw)").filter(
            f"total <= {max_bytes}"
        )

    sampled_keys = sample_class("toxic").union(sample_class("NOT toxic"))
    sample = _select_utf8_texts(docs).join(F.broadcast(sampled_keys), DOCUMENT_KEY)
    return sample.select("draw", "toxic", "text").distinct().toArrow().sort_by("draw")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SvmSettings = SvmSettings(),
    documents_per_class: int = TRAINING_DOCUMENTS_PER_CLASS,
    bytes_per_class: int = TRAINING_BYTES_PER_CLASS,
) -> SentenceSvm:
    """Train a sentence-level SVM from document-level ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on a sample of at most ``documents_per_class`` whole documents and
    ``bytes_per_class`` bytes per class. Null labels are ignored, and an id is toxic if any of its
    labels is. Without examples of both classes, every text gets the same score, below 0.5.
    """
    sample = _sample_training_texts(docs, labels, documents_per_class, bytes_per_class)
    is_toxic = np.asarray(sample["toxic"], bool)
    return SentenceSvm.fit(sample["text"].combine_chunks(), is_toxic, settings)


def score_toxicity(docs: DataFrame, model: SentenceSvm) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score`` >= 0.5).

    The score depends only on the text and is the maximum over its sentences. A null text or one
    with no words scores as a sentence that matches no landmark. Every row with a non-null id is
    scored, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(batches):
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield chunk["doc_id"], broadcast_model.value.scores(chunk["text"])

    scores = map_batches(
        _select_utf8_texts(docs).drop("text_key"),
        score_texts,
        "doc_id long, score double",
    )
    return with_columns(scores, predicted="int(score >= 0.5)")
