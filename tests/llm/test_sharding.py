"""Tests for the Feistel shuffle, shard assignment and shard writing."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
)
from tierline.llm.sharding import Shuffle, assign_shards, write_shards


@pytest.mark.parametrize("n_rows", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_shuffle_is_an_invertible_permutation(n_rows):
    shuffle = Shuffle(n_rows, 7, seed=3)
    shards, slots = shuffle.place(np.arange(n_rows))
    assert sorted(slots * 7 + shards) == list(range(n_rows))
    assert shuffle.row_at(shards, slots).tolist() == list(range(n_rows))


def test_shuffle_scales_to_trillions_of_rows_and_checks_bounds():
    shuffle = Shuffle(3 * 10**12, 1000, seed=1)
    row_indices = np.array([0, 2**40, 3 * 10**12 - 1])
    assert shuffle.row_at(*shuffle.place(row_indices)).tolist() == row_indices.tolist()
    with pytest.raises(ValueError, match="only"):
        shuffle.place(np.array([3 * 10**12]))


def test_shuffle_is_uncorrelated_with_input_order_and_other_seeds():
    row_indices = np.arange(20_000)
    slots, other_seed_slots = (
        Shuffle(len(row_indices), 1, seed).place(row_indices)[1] for seed in (0, 1)
    )
    for other in (row_indices, other_seed_slots, np.roll(slots, 1)):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.03


def test_shards_are_balanced_contiguous_and_independent_of_input_layout(
    spark, wide_spark
):
    def collect_assignments(session, rows):
        sharded_rows = assign_shards(make_documents_df(session, rows), 4).collect()
        assert {row.document.shard for row in sharded_rows} == {"extra"}
        return sorted(
            (r.slot, r.shard, r.doc_id, r.document.text or "") for r in sharded_rows
        )

    actual = collect_assignments(spark, make_edge_case_rows())
    assert [assignment[:2] for assignment in actual] == [
        divmod(n, 4) for n in range(len(actual))
    ]
    assert Counter(assignment[2:] for assignment in actual) == Counter(
        extract_id_text_pairs(make_edge_case_rows())
    )
    assert collect_assignments(wide_spark, make_edge_case_rows()[::-1]) == actual


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [(n, "same") for n in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=10)
    for shard in range(2):
        parts = sorted((tmp_path / "out" / f"shard={shard}").glob("part=*/*.parquet"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert (len(parts), slots) == (3, list(range(25)))
