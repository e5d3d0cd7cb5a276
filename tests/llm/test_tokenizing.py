"""Tests for per-word encoding and byte-level BPE, against `tokenizers` and `tiktoken`."""

from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.brute_force import token_ids, unpack_ids
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
    generate_prose,
)
from tierline.llm import byte_bpe
from tierline.llm.byte_bpe import SPLIT_PATTERN, PrefixTable, Vocabulary
from tierline.llm.texts import Texts
from tierline.llm.tokenizing import WordCache, load_tokenizer, tokenizer_file

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aBsé́ßİΣ中😀1².,'=",
    *(" ", "\n", " the", "ing", "'ll", "<|endoftext|>"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
no_deadline = settings(deadline=None)
cached_tokenizer = cache(load_tokenizer)


@cache
def vocabulary():
    return Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))


@cache
def published(pattern=SPLIT_PATTERN):
    ranks = vocabulary().ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_without_splitting(text):
    return published("(?s).+").encode_ordinary(text)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@no_deadline
@given(texts=st.lists(edge_case_texts))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    actual = encode_texts(cached_tokenizer(tokenizer_file(name)), texts)
    assert actual == [token_ids(name, text) for text in texts]


def test_falls_back_to_full_text_encoding_when_tokens_span_words(tmp_path):
    tokens = {"s": 0, " ": 1, "o": 2, "s ": 3}
    Tokenizer(models.BPE(tokens, [("s", " ")])).save(str(tmp_path / "spanning.json"))
    assert encode_texts(load_tokenizer(str(tmp_path / "spanning.json")), ["s o"]) == [
        [3, 2]
    ]


def test_encoding_is_correct_after_cache_eviction():
    encoder = WordCache(vocabulary().encode, max_bytes=500)
    for text in (generate_prose(1), generate_prose(2), generate_prose(1)):
        assert encode_texts(encoder, [text]) == [published().encode_ordinary(text)]


@no_deadline
@given(st.lists(edge_case_texts))
def test_prefix_table_encoding_matches_tiktoken(texts):
    actual = encode_texts(WordCache(vocabulary().encode), texts)
    assert actual == [published().encode_ordinary(text) for text in texts]


@no_deadline
@given(st.lists(edge_case_texts, max_size=5))
def test_append_matches_full_reencoding_for_every_prefix(parts):
    table = PrefixTable(vocabulary())
    for part in parts:
        table.append(part.encode())
    for count in range(len(parts) + 1):
        prefix = "".join(parts[:count])
        assert table.ids(len(prefix.encode())) == encode_without_splitting(prefix)


@no_deadline
@given(st.integers(0, 900), st.integers(0, 300), edge_case_texts)
def test_replace_matches_full_reencoding(start, length, replacement):
    text = generate_prose(3, 100) + "=" * 300 + generate_prose(4, 100)
    table = PrefixTable(vocabulary(), text.encode())
    table.replace(start, start + length, replacement.encode())
    assert table.ids() == encode_without_splitting(
        text[:start] + replacement + text[start + length :]
    )


def test_replace_recomputes_only_nearby_positions():
    table = PrefixTable(vocabulary(), generate_prose(5, 5000).encode())
    assert table.replace(1000, 1010, b"edit") < 3 * vocabulary().longest


def test_ignores_tokens_unreachable_by_merges():
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    assert PrefixTable(Vocabulary(ranks), b"xyzabc").ids() == [*b"xyza", 256]


def test_edge_case_rows_round_trip_through_encode_and_decode(spark):
    encoded_df = byte_bpe.encode_documents(
        make_documents_df(spark, make_edge_case_rows()), vocabulary()
    )
    actual = byte_bpe.decode_documents(encoded_df, vocabulary()).collect()
    expected = [
        (n, published().encode_ordinary(text), text)
        for n, text in extract_id_text_pairs(make_edge_case_rows())
    ]
    assert sorted(
        (n, unpack_ids(ids), data.decode()) for n, ids, data in actual
    ) == sorted(expected)
