"""Tests that packing includes every token once, minimizes padding and balances sequence cost."""

from collections import Counter
from random import Random
from statistics import pstdev

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import token_ids, unpack_ids
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
    generate_prose,
)
from tierline.llm.packing import (
    AttentionCost,
    pack_balanced,
    pack_documents,
    explode_pieces,
)
from tierline.llm.tokenizing import tokenizer_file

TOKENIZER = "word_bpe_49k.json"
COST = AttentionCost(model_width=1)


def get_piece_lengths(sequences):
    return [[piece.length for piece in pieces] for pieces in sequences]


def test_assigns_longest_item_to_lowest_cost_sequence_with_capacity():
    # After three items, the second sequence has more tokens but still has the lower cost.
    assert get_piece_lengths(pack_balanced([2, 12, 7, 6], 20, COST)) == [
        [12],
        [7, 6, 2],
    ]
    assert get_piece_lengths(pack_balanced([6, 6, 6], 9, COST)) == [[6, 3], [6, 3]]


@given(st.lists(st.integers(1, 16)))
def test_packs_every_token_once_into_fewest_sequences(lengths):
    sequences = pack_balanced(lengths, 16, COST)
    assert len(sequences) == -(-sum(lengths) // 16)
    assert all(0 < sum(sizes) <= 16 for sizes in get_piece_lengths(sequences))
    packed = [
        (item, start + k)
        for seq in sequences
        for item, start, n in seq
        for k in range(n)
    ]
    assert sorted(packed) == [
        (item, k) for item, n in enumerate(lengths) for k in range(n)
    ]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng = Random(1)
    lengths = [rng.randrange(10, 700) for _ in range(2000)]
    sequential_costs, position = Counter(), 0
    for length in lengths:
        while length:
            piece_length = min(length, 2048 - position % 2048)
            sequential_costs[position // 2048] += COST(piece_length)
            position = position + piece_length
            length = length - piece_length
    balanced_costs = [
        sum(map(COST, sizes))
        for sizes in get_piece_lengths(pack_balanced(lengths, 2048, COST))
    ]
    assert pstdev(balanced_costs) < pstdev(sequential_costs.values()) / 3


def test_edge_case_documents_can_be_reconstructed_from_pieces(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    path = tokenizer_file(TOKENIZER)
    sequences = pack_documents(docs, path, end_id=1, chunks_per_pool=100)
    actual, seq_lengths = Counter(), Counter()
    for piece in explode_pieces(sequences).orderBy("offset").collect():
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
        for position, token in enumerate(unpack_ids(piece.ids), piece.start):
            actual[piece.doc_id, piece.doc_tokens, position, token] += 1
    tokenized = [
        (n, [*token_ids(TOKENIZER, text), 1])
        for n, text in extract_id_text_pairs(make_edge_case_rows())
    ]
    assert actual == Counter(
        (n, len(ids), *pair) for n, ids in tokenized for pair in enumerate(ids)
    )
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.97 * 2048 * len(seq_lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def pack_text(text):
        docs = make_documents_df(spark, [(1, text)])
        return unpack_ids(
            pack_documents(docs, tokenizer_file(TOKENIZER), 1, 8, pad_id=7).first().ids
        )

    assert pack_text("a b")[2:] == [1, 7, 7, 7, 7, 7]
    assert pack_text("a b c")[3:] == [1]


def test_packing_is_independent_of_partitioning_and_row_order(spark, wide_spark):
    def pack_rows(session, rows):
        docs = make_documents_df(session, rows)
        path = tokenizer_file(TOKENIZER)
        return sorted(
            pack_documents(docs, path, 1, capacity=64, chunks_per_pool=40).collect()
        )

    rows = [(n, generate_prose(n % 20, n % 30)) for n in range(90)]
    assert pack_rows(spark, rows) == pack_rows(wide_spark, rows[::-1])
