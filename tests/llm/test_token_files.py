"""Tests for token plane files: round trips, random access, corruption and failed task attempts."""

import io

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import token_ids, unpack_ids
from tests.llm.documents import (
    make_documents_df,
    extract_id_text_pairs,
    make_edge_case_rows,
)
from tierline.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tierline.llm.token_files import read_token_files, write_token_files
from tierline.llm.tokenizing import tokenizer_file

TOKENIZER = "byte_bpe_50k.json"


def serialize_token_ids(id_lists, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(id_lists):
        writer.add(
            np.array([doc_id]), np.array(ids, np.uint32), np.array([0, len(ids)])
        )
    writer.finish()
    return stream.getvalue()


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.builds(Layout, st.integers(1, 20), st.sampled_from([1, 8])),
)
def test_reader_supports_random_access_by_document(id_lists, layout):
    reader = PlaneReader(io.BytesIO(serialize_token_ids(id_lists, layout)))
    assert (reader.layout, reader.doc_ids.tolist()) == (
        layout,
        list(range(len(id_lists))),
    )
    spans = zip(reader.offsets, reader.offsets[1:])
    assert [reader.ids(start, stop).tolist() for start, stop in spans] == id_lists


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_compress_better_than_raw_ids(plane_bits):
    ids = np.random.default_rng(1).integers(0, 50_000, 300_000).astype("<u4")
    size = len(serialize_token_ids([ids], Layout(plane_bits=plane_bits)))
    assert size < min(2.01 * len(ids), 0.9 * len(zstandard.compress(ids.tobytes())))


def test_corruption_is_detected_and_other_blocks_remain_readable():
    content = bytearray(serialize_token_ids([range(1000)], Layout(block_ids=100)))
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(io.BytesIO(content[:-1]))
    # Corrupt one byte of the first frame.
    content[40] ^= 1
    reader = PlaneReader(io.BytesIO(content))
    assert reader.ids(100, 1000).tolist() == list(range(100, 1000))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)


def test_edge_case_rows_round_trip_in_id_order_ignoring_orphan_files(
    wide_spark, tmp_path
):
    docs_df = make_documents_df(wide_spark, make_edge_case_rows())
    path = tmp_path / "token ids"
    write_token_files(docs_df, str(path), tokenizer_file(TOKENIZER), 0, Layout(1000, 1))
    assert len(list(path.glob("*.planes"))) > 1
    (path / "ids-000000-0000-lost.planes").write_bytes(b"cut off")

    actual = read_token_files(wide_spark, str(path)).orderBy("start").collect()
    expected = [
        (n, [*token_ids(TOKENIZER, text), 0])
        for n, text in extract_id_text_pairs(make_edge_case_rows())
    ]
    assert sorted((row.doc_id, unpack_ids(row.ids)) for row in actual) == sorted(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(n for n, _ in expected)
    end_offsets = np.cumsum([len(row.ids) // 4 for row in actual])
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(path), tokenizer_file(TOKENIZER), 0)
