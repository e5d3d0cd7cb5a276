"""Tests for SimHash fingerprints, covering masks and grouping, against all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
    generate_prose,
)
from tierline.functions.frames import create_local_df
from tierline.llm.components import connected_components
from tierline.llm.simhash import (
    covering_masks,
    find_near_duplicates,
    group_fingerprints,
)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("bits", [2**64 - 1, 0x8421_0F00_0000_1234, 0b10111])
def test_masks_cover_every_difference_within_hamming_radius(bits, radius):
    masks = covering_masks(bits, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(mask and mask & bits == mask for mask in masks)
    for flipped_bits in combinations(
        [1 << pos for pos in range(64) if bits >> pos & 1], radius
    ):
        assert any(sum(flipped_bits) & mask == 0 for mask in masks)


def test_fingerprints_and_components_match_brute_force(spark):
    original = generate_prose(1, 600)
    rows = [
        *make_edge_case_rows(),
        (20, original.upper()),
        (21, "two\twords"),
        (22, "É"),
        (23, "é"),
    ]
    rows += [(30 + n, f"{original} {generate_prose(n, n)}") for n in range(25)]
    fingerprints = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text in extract_id_text_pairs(rows)
    ]
    expected = [
        (*pair, root)
        for pair, root in zip(fingerprints, brute_force.components(fingerprints, 2))
    ]
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sorted(unsigned_rows) == sorted(expected)
    assert {row.doc_id for row in actual if row.component_id == 1} == {1, 2, 3}
    assert sum(row.component_id == 20 for row in actual) > 3


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 16), (3, 256)])
def test_grouping_matches_brute_force_with_skewed_buckets(spark, radius, max_bucket):
    rng = Random(5)
    center = rng.getrandbits(64)
    bit_positions = [63, *rng.sample(range(63), 23)]
    fingerprints = [
        (
            n,
            center
            ^ sum(1 << pos for pos in rng.sample(bit_positions, rng.randrange(3, 8))),
        )
        for n in range(400)
    ]
    signed_rows = [(n, (bits ^ 2**63) - 2**63) for n, bits in fingerprints]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    actual = (
        group_fingerprints(fingerprints_df, radius, max_bucket)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force.components(fingerprints, radius)
    assert [row.component_id for row in actual] == expected
    assert 20 < len(set(expected)) < 380


def test_connected_components_maps_chain_and_star_graphs_to_min_node(spark):
    chain = Random(6).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
    assert dict(connected_components(edges_df).collect()) == expected
