"""Tests for text statistics, the Kneser-Ney model (against a reference) and perplexity bounds."""

import math
import re
import string
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import text_counts
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
    generate_prose,
)
from tierline.functions.frames import with_columns
from tierline.llm.corpus import select_keyed_texts
from tierline.llm.language_model import FALLBACK_DISCOUNTS, HashArrays, LanguageModel
from tierline.llm.quality_rules import COUNTS, apply_quality_rules
from tierline.llm.text_statistics import TextStatistics
from tierline.llm.texts import Texts


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for level in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = all(n[k] for k in range(1, 5)) and [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            is_valid = estimates and min(estimates) > 0
            self.discounts[level] = (
                0,
                *(estimates if is_valid else FALLBACK_DISCOUNTS),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        data = (
            b"\xff" * (self.order - 1) + re.sub("[0-9]", "0", text).encode() + b"\xfe"
        )
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def surprise(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a\n", "é", "\n", " ", "#"])).map("".join)
    )
)
def test_text_statistics_match_brute_force(texts):
    statistics = TextStatistics(Texts.of(pa.array(texts, pa.string())))
    actual = zip(*(getattr(statistics, name).tolist() for name in COUNTS))
    assert list(actual) == [text_counts(text) for text in texts]


@given(
    st.lists(st.lists(st.sampled_from(["a b c ", "d e f g ", "a ", "h "])).map("".join))
)
def test_repeated_phrases_are_counted_per_text(texts):
    statistics = TextStatistics(Texts.of(pa.array(texts * 2, pa.string())))
    assert statistics.n_repeat_words.tolist() == [
        text_counts(text)[-1] for text in texts * 2
    ]


any_hashes = st.sampled_from([-(2**63), 2**63 - 1]) | st.integers(-(2**63), 2**63 - 1)


@given(st.dictionaries(any_hashes, st.floats(0, 1, width=32)), st.lists(any_hashes))
def test_hash_arrays_look_up_present_and_missing_keys(entries, extra_keys):
    values = np.array(list(entries.values()), np.float32)
    table = pa.table(
        {"hash": np.array(list(entries), np.int64), "mass": values, "backoff": values}
    )
    arrays = HashArrays.of(table)
    lookup_keys = np.array([*extra_keys, *entries], np.int64)
    assert arrays.mass_of(lookup_keys).tolist() == [
        entries.get(key, 0) for key in lookup_keys.tolist()
    ]
    assert arrays.backoff_of(lookup_keys).tolist() == [
        entries.get(key, 1) for key in lookup_keys.tolist()
    ]
    assert arrays.lacking(lookup_keys).tolist() == [
        key for key in extra_keys if key not in entries
    ]


@pytest.mark.parametrize("order", [2, 5])
def test_broadcast_and_distributed_scoring_match_reference_model(spark, order):
    def make_two_model_df(texts):
        keyed_df = select_keyed_texts(make_documents_df(spark, enumerate(texts)))
        return with_columns(keyed_df, model="xxhash64(doc_id % 2)")

    corpus = [*(generate_prose(n, 60) for n in range(9)), "room 101", ""]
    held_out = [
        generate_prose(50, 30),
        generate_prose(51, 30, "bb"),
        "",
        "room 747 😀",
        "k",
    ]
    reference_models = [
        ReferenceLanguageModel(corpus[parity::2], order) for parity in range(2)
    ]
    expected = {
        n: reference_models[n % 2].surprise(text) for n, text in enumerate(held_out)
    }
    context = reference_models[0].grams(corpus[0])[9][:-1]
    total = sum(
        reference_models[0].probability(context + bytes([byte])) for byte in range(256)
    )
    assert total == pytest.approx(1)

    model = LanguageModel.train(make_two_model_df(corpus), order)
    for max_broadcast_entries in (10**6, model.entries.count() // 2, 0):
        scored_df = model.map_surprise(
            make_two_model_df(held_out),
            lambda chunk, surprisal: (chunk["doc_id"], surprisal),
            "doc_id long, surprise double",
            max_broadcast_entries,
        )
        assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-5)


def test_partial_broadcast_matches_full_broadcast_for_texts_without_rare_ngrams(spark):
    def make_single_model_df(texts):
        return with_columns(
            select_keyed_texts(make_documents_df(spark, enumerate(texts))),
            model="xxhash64(0)",
        )

    model = LanguageModel.train(make_single_model_df(["usual"] * 9 + ["odd"]), 3)
    full_broadcast_scores, partial_broadcast_scores = (
        model.map_surprise(
            make_single_model_df(["usual"]),
            lambda _, surprisal: [surprisal],
            "surprise double",
            max_broadcast_entries,
        ).collect()
        for max_broadcast_entries in (model.entries.count(), model.entries.count() - 1)
    )
    assert (
        len(full_broadcast_scores) == 1
        and partial_broadcast_scores == full_broadcast_scores
    )


def test_rejects_perplexity_outliers_per_language(spark):
    rng = Random(1)
    # Synthetic outliers: random letters, a run of the shortest words, and mislabelled prose.
    outliers = {
        -1: " ".join(
            "".join(rng.choices(string.ascii_letters, k=5)) for _ in range(120)
        ),
        -2: " ".join(rng.choices(["ka", "lo", "mi", "tu", "sa", "no", "pi"], k=120)),
        -3: " ".join(rng.choices(["gä", "ach", "eng", "ung", "zwo", "fru"], k=120)),
    }
    rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb", "aa"] * 60)
    ]
    rows += [(1000 + n, rows[0][1], "aa") for n in range(200)]
    rows += [(n, text, "bb" if n == -3 else "aa") for n, text in outliers.items()]
    results = {
        row.doc_id: row
        for row in apply_quality_rules(make_documents_df(spark, rows)).collect()
    }
    assert {n for n, row in results.items() if not row.kept} == set(outliers)
    assert not any(row.base_failed for row in results.values())
    assert results[-1].log_perplexity > results[-1].upper_bound
    assert results[-2].log_perplexity < results[-2].lower_bound
    assert len({row.upper_bound for row in results.values()}) > 2


def test_base_rules_handle_edge_cases_and_threshold_boundaries(wide_spark):
    phrase = "a b c d e f g h i"
    boundary_texts = {
        20: generate_prose(20, 19),
        21: generate_prose(21, 20),
        22: f"{phrase} {generate_prose(22, 42)} {phrase}",
        23: f"{phrase} {generate_prose(23, 41)} {phrase}",
    }
    rows = [*make_edge_case_rows(), *boundary_texts.items()]
    results = apply_quality_rules(make_documents_df(wide_spark, rows)).collect()
    expected = [
        (doc_id, *text_counts(text)) for doc_id, text in extract_id_text_pairs(rows)
    ]
    assert sorted(row[:6] for row in results) == sorted(expected)
    assert {row.doc_id for row in results if row.base_failed} == {
        1,
        2,
        3,
        4,
        5,
        6,
        9,
        20,
        23,
    }
    assert all(
        row.kept != row.base_failed and row.upper_bound is None for row in results
    )
