"""Tests for substring deduplication, against a brute-force count of every sliding window."""

from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import remove_repeated_spans
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
    generate_prose,
)
from tierline.llm import queries
from tierline.llm.suffix_dedup import find_repeats, remove_repeats
from tierline.llm.suffix_sort import SuffixSorter


def assert_matches_brute_force(spark, rows, window, **options):
    ids, texts = zip(
        *((doc_id, text.encode()) for doc_id, text in extract_id_text_pairs(rows))
    )
    expected = [
        (doc_id, len(text), *dedup_result)
        for doc_id, text, dedup_result in zip(
            ids, texts, remove_repeated_spans(texts, window)
        )
    ]
    actual = find_repeats(make_documents_df(spark, rows), window, **options).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("depth", [3, 5, 17])
def test_radix_sort_returns_tied_suffixes_in_order(depth):
    data = np.random.default_rng(1).choice([0, 255], 60_000).astype(np.uint8)
    starts = np.arange(len(data) - depth + 1)
    tied_starts, groups = SuffixSorter(data, depth).ties(starts, np.zeros_like(starts))
    windows = np.lib.stride_tricks.sliding_window_view(data, depth)
    _, rank, counts = np.unique(
        windows, axis=0, return_inverse=True, return_counts=True
    )
    assert tied_starts.tolist() == sorted(
        starts[counts[rank] > 1], key=rank.__getitem__
    )
    assert (np.diff(groups) > 0).tolist() == (np.diff(rank[tied_starts]) > 0).tolist()


def test_find_repeats_handles_window_boundaries_and_edge_cases(spark):
    passage = generate_prose(100)
    rows = [
        *make_edge_case_rows(),
        *((20, f"<{passage[:200]}>"), (21, f"[{passage[:200]}]")),
        *((22, f"<{passage[300:499]}>"), (23, f"[{passage[300:499]}]")),
        *(
            (24, generate_prose(101)[:150]),
            (25, generate_prose(101)[150:300]),
            (26, generate_prose(101)),
        ),
        (27, f"{generate_prose(102)} and {generate_prose(102)}"),
        *((28, "z" * 200), (29, "y" * 201)),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(
    ("window", "max_bucket_runs"), [(2, 50), (13, 5), (13, 60_000)]
)
def test_splitting_skewed_buckets_preserves_results(spark, window, max_bucket_runs):
    rng = Random(2)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(200)]
    rows.append((200, "".join(rng.choices("xy", k=4000))))
    assert_matches_brute_force(spark, rows, window, max_bucket_runs=max_bucket_runs)


def test_find_repeats_handles_span_shared_by_thousands_of_documents(wide_spark):
    rows = [
        (
            n,
            f"{generate_prose(n, 25)} {generate_prose(-1, 15)} {generate_prose(n % 2500, 25)}",
        )
        for n in range(2, 5000)
    ]
    assert_matches_brute_force(wide_spark, rows, 200)


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    rows = [
        (1, "onei" + "0123456789" + "é!"),
        (2, "twoj" + "0123456789" + "è?"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df, window=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = sorted(deduplicated_df.collect())
    assert [row.text for row in actual] == ["onei!", "twoj?", ""]
    assert [row[2:] for row in actual] == [row[2:] for row in docs_df.collect()]


def test_final_plan_scans_documents_once(spark, tiny_dir, capsys):
    result_df = queries.suffix_array_dedup(spark, tiny_dir)
    assert any(0 < row.n_removed < row.n_bytes for row in result_df.collect())
    result_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("documents.parquet") == 1
