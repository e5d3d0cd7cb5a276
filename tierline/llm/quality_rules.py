"""Quality filtering with count-based heuristics and per-language perplexity bounds.

Garbled text has high perplexity and templated text has low perplexity, so each language has a lower
and an upper bound, both learned from the corpus. A language model overfits its training texts,
including low-quality ones. To avoid leakage, the corpus is split into two folds, and each text is
scored by the model trained on the fold that contains neither the text nor its duplicates.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import aggregate, with_columns
from tierline.llm.corpus import select_keyed_texts, materialize
from tierline.llm.language_model import MAX_BROADCAST_ENTRIES, LanguageModel
from tierline.llm.text_statistics import TextStatistics
from tierline.llm.texts import Texts
from tierline.operators.lookup import join_lookup

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Quartiles are approximated from a log-scale histogram with a relative bin width of 0.1%.
_BINS = 1000

_QUARTILE_GAP_IN_DEVIATIONS = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A language's accepted band of log perplexity runs from ``median / factor`` to
    ``median * factor``. The factor spans ``deviations`` robust standard deviations and is at least
    ``min_band_factor``. The band widens for texts shorter than ``steady_words``, whose perplexity
    is noisier. A (language, fold) group with under ``min_band_texts`` distinct texts has no band.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    order: int = 5
    deviations: float = 4.0
    min_band_factor: float = 1.25
    steady_words: int = 100
    min_band_texts: int = 10
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES


def _compute_text_metrics(chunk: pa.RecordBatch, surprise: np.ndarray) -> tuple:
    stats = TextStatistics(Texts.of(chunk["text"]))
    # Exclude punctuation-only tokens, which would dilute the mean surprisal. The +1 is end-of-text.
    has_alnum = stats.bytes_per_distinct_word(_LETTERS_AND_DIGITS) > 0
    log_perplexity = surprise / (stats.sum_over_words(has_alnum) + 1)
    key_columns = chunk.select(["doc_id", "text_key", "band"]).columns
    return *key_columns, log_perplexity, *(getattr(stats, name) for name in COUNTS)


def _compute_perplexity_bands(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each band's ``center`` and ``factor``, counting duplicate texts once."""
    binned_df = metrics_df.filter("NOT base_failed").selectExpr(
        "band",
        "text_key",
        f"floor(ln(greatest(log_perplexity, 1e-9)) * {_BINS}) AS bin",
    )
    window_sum = "sum(count(*)) OVER (PARTITION BY band {})".format
    histogram_df = aggregate(
        binned_df.distinct().groupBy("band", "bin"),
        n="count(*)",
        share=f"{window_sum('ORDER BY bin')} / {window_sum('')}",
    )
    q1, median, q3 = (
        f"min(IF(share >= {q}, bin, NULL)) / {_BINS}" for q in (0.25, 0.5, 0.75)
    )
    robust_std = f"({q3} - {q1}) / {_QUARTILE_GAP_IN_DEVIATIONS}"
    bands_df = aggregate(
        histogram_df.groupBy("band"),
        n="sum(n)",
        center=f"exp({median})",
        factor=f"greatest(exp({rules.deviations} * {robust_std}), {rules.min_band_factor}D)",
    )
    return bands_df.filter(f"n >= {rules.min_band_texts}").drop("n")


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``COUNTS``, per-word ``log_perplexity``, bounds and ``kept`` flag.

    ``base_failed`` flags texts with too few words (including empty texts) or too many words in
    repeated phrases. Other texts are kept unless their perplexity is outside the inclusive bounds.
    Rows with a null ``lang``, or all rows if the column is missing, count as a separate language.
    Null text is treated as empty, duplicate rows get the same result, and null ids are dropped.
    """
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = with_columns(
        select_keyed_texts(docs, language=language), half="pmod(text_key, 2)"
    )
    model = LanguageModel.train(
        with_columns(texts, model="xxhash64(half)"), rules.order
    )
    scored_df = model.map_surprise(
        with_columns(
            texts, model="xxhash64(1 - half)", band="xxhash64(language, half)"
        ).drop("language"),
        _compute_text_metrics,
        "doc_id long, text_key int, band long, log_perplexity double, "
        + ", ".join(f"{name} long" for name in COUNTS),
        rules.max_broadcast_entries,
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics_df = materialize(
        with_columns(
            scored_df, base_failed=f"n_words < {rules.min_words} OR {too_repetitive}"
        ),
        "perplexities",
    )
    bands_df = materialize(
        _compute_perplexity_bands(metrics_df, rules), "perplexity-bands"
    )
    factor = (
        f"pow(factor, sqrt(greatest(1, {rules.steady_words} / greatest(n_words, 1))))"
    )
    with_bounds_df = with_columns(
        join_lookup(metrics_df, bands_df, ["band"], ["doc_id"]),
        lower_bound=f"center / {factor}",
        upper_bound=f"center * {factor}",
    )
    within_bounds = "coalesce(log_perplexity BETWEEN lower_bound AND upper_bound, true)"
    return with_bounds_df.selectExpr(
        "doc_id",
        *COUNTS,
        "base_failed",
        f"NOT base_failed AND {within_bounds} AS kept",
        "log_perplexity",
        "lower_bound",
        "upper_bound",
        "text_key",
    )
