"""Tests for the pipeline stages, resuming a failed run, and all queries on empty input."""

import pytest

import corpus_pipeline
from tests.llm.brute_force import token_ids
from tests.llm.documents import make_documents_df, make_edge_case_rows, generate_prose
from tierline.functions.frames import with_columns, create_local_df
from tierline.llm import queries
from tierline.llm.corpus import materialize
from tierline.session import run_concurrently


def test_each_stage_removes_only_targeted_content(spark):
    passage = generate_prose(900, 60)
    rows = {n: generate_prose(n, 200) for n in range(40)} | {
        50: "too short",
        51: generate_prose(1, 200) + "\n",
        52: generate_prose(2, 200).capitalize(),
        53: f"{generate_prose(53)} ({passage})",
        54: f"[{passage}] {generate_prose(54)}",
    }
    docs = with_columns(
        make_documents_df(spark, rows.items()), n_chars="bigint(length(text))"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_id in zip(filters, [50, 1, 52, None], strict=True):
        input_docs, docs = docs, materialize(stage(spark, docs, ""), name)
        rows.pop(dropped_id, None)
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == list(rows)

    rows |= {53: f"{generate_prose(53)} ()", 54: f"[] {generate_prose(54)}"}
    assert {row.doc_id: row.text for row in docs.collect()} == rows
    assert all(
        row.n_chars == len(row.text) and row.kept == "extra" for row in docs.collect()
    )
    lengths = dict(pack(spark, docs, "").groupBy("doc_id").sum("length").collect())
    assert lengths == {
        n: len(token_ids("word_bpe_49k.json", text)) + 1 for n, text in rows.items()
    }


@pytest.mark.parametrize(
    ("stage", "small_ids"),
    [
        (corpus_pipeline.drop_low_quality, [7, 7, 8, 8]),
        (corpus_pipeline.drop_exact_copies, [3, 4, 5, 6, 7, 8, 8, 9]),
        (corpus_pipeline.drop_near_copies, [1, 4, 5, 6, 7, 8, 8, 9]),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 9]),
    ],
)
def test_stage_handles_edge_case_rows(spark, stage, small_ids):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in result.collect()) == [
        -(2**63),
        *small_ids,
        2**63 - 1,
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def uppercase_text(spark, docs, sf_dir):
        stage_calls.append("shout")
        return docs.selectExpr("doc_id", "upper(text) AS text")

    def fail_once_then_repeat_text(spark, docs, sf_dir):
        text = (
            "repeat(text, 2)"
            if "echo" in stage_calls
            else "string(raise_error('on purpose'))"
        )
        stage_calls.append("echo")
        return with_columns(docs, text=text)

    def run_and_collect_texts():
        result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
        return sorted(row.text for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("shout", uppercase_text), ("echo", fail_once_then_repeat_text)],
    )
    make_documents_df(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="on purpose"):
        run_and_collect_texts()
    assert run_and_collect_texts() == run_and_collect_texts() == ["AA"]
    assert stage_calls == ["shout", "echo", "echo"]

    make_documents_df(spark, [(2, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_and_collect_texts() == ["AA", "BB"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    all_queries = [
        corpus_pipeline.run,
        queries.weak_label_quality,
        queries.exact_dedup,
        queries.suffix_array_dedup,
        queries.feistel_sharding,
        queries.perplexity_quality_rules,
        queries.cost_balanced_packing,
        queries.simhash_near_dedup,
        queries.string_kernel_toxicity,
        queries.byte_bpe_round_trip,
        queries.token_plane_files,
    ]
    results = run_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), all_queries
    )
    assert results == [[]] * len(all_queries)
