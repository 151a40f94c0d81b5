import pytest

import corpus_pipeline
from tablewright.llm.staging import stage
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.measuring import get_metric_values, written_steps
from tests.support import Stop, to_multiset, inject_failure_at_call

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(1, 15)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def run_pipeline_steps(spark, docs, input_dir):
    rows = [
        (doc_id, text, "xx" if doc_id else None, doc_id and f"s{doc_id}", None)
        for doc_id, text in docs
    ]
    stage_dfs = [with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], input_dir)))
    return stage_dfs


def test_each_stage_filters_expected_documents(spark, folder):
    base_text = generate_text(2, 20_000)
    unique_text = generate_text(3, 50)
    footer = "The same closing line on every page"
    docs = [
        (1, f"{base_text}\n{footer}"),
        (2, "1234 5678"),
        (3, None),
        (4, ""),
        (5, f"{base_text}\n{footer}!"),
        (6, f"{base_text} with a new ending"),
        (7, f"{generate_text(4, 50)} {LEAKED_TEXT}"),
        (8, f"{unique_text}\n{footer}"),
        (8, f"{unique_text}\n{footer}"),
        (None, generate_text(5, 50)),
    ]
    input_df, *filtered_dfs, pieces_df = run_pipeline_steps(spark, docs, folder)
    assert all(df.dtypes == input_df.dtypes for df in filtered_dfs)
    expected_ids = [
        [1, 5, 6, 7, 8, 8, None],
        [1, 6, 7, 8, 8, None],
        [1, 7, 8, None],
        [1, 8, None],
    ]
    assert [to_multiset(df.select("doc_id")) for df in filtered_dfs] == [
        to_multiset([*zip(ids)]) for ids in expected_ids
    ]
    assert to_multiset(
        filtered_dfs[-1].filter("doc_id = 8").select("text", "n_chars")
    ) == to_multiset([(unique_text, len(unique_text))])
    assert {piece.doc_id for piece in pieces_df.collect()} == {1, 8, None}


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(spark, folder):
    base_text = "\n".join(generate_text(seed, 200) for seed in range(10, 60))
    docs = [
        (1, f"{base_text}\n{generate_text(2, 6)}"),
        (2, f"{base_text}\n{generate_text(3, 6)}"),
        (3, generate_text(4, 50)),
    ]
    # Document 3 is also a near-duplicate in the source table, but the stages receive different text.
    source_rows = [*docs[:2], (3, base_text)]
    table(spark, source_rows, "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet"
    )
    _, _, line_deduped_df, near_deduped_df, *_ = run_pipeline_steps(spark, docs, folder)
    assert line_deduped_df.filter("doc_id = 2").first().text == generate_text(3, 6)
    assert to_multiset(near_deduped_df.select("doc_id")) == to_multiset([(1,), (3,)])


def test_near_dedup_does_not_broadcast_bucket_rows_or_lines(spark, folder):
    docs = [
        (doc_id, generate_text(doc_id % 180, 400) + f" end{doc_id}")
        for doc_id in range(200)
    ]
    table(spark, docs, "doc_id long, text string").write.parquet(
        f"{folder}/documents.parquet"
    )
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    with written_steps() as plan_nodes:
        corpus_pipeline.keep_one_of_each_group(spark, input_df, folder)
    assert max(
        get_metric_values(plan_nodes, "BroadcastExchange", "numOutputRows")
    ) <= len(docs)
    broadcast_schemas = (
        node.schema().toDDL()
        for node in plan_nodes
        if node.nodeName() == "BroadcastExchange"
    )
    assert not any("lines" in schema for schema in broadcast_schemas)


def test_language_filter_does_not_drop_entire_unlabelled_corpus(spark, folder):
    docs_df = table(
        spark,
        [(1, generate_text(1, 9), None, None, None), (2, "", None, "s", 0)],
        DOCUMENT_SCHEMA,
    )
    assert corpus_pipeline.keep_known_languages(spark, docs_df, folder).count() == 1


def test_all_stages_handle_empty_table(spark, folder):
    assert [df.count() for df in run_pipeline_steps(spark, [], folder)] == [0] * 6


def test_interrupted_run_resumes_and_retains_most_sample_documents(
    spark, sample, output, monkeypatch
):
    inject_failure_at_call(monkeypatch, corpus_pipeline, "drop_near_duplicates")
    with pytest.raises(Stop):
        corpus_pipeline.run(spark, sample, output)
    inject_failure_at_call(monkeypatch, corpus_pipeline, "dedupe_lines")
    retained_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, sample, output).collect()
    }
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    assert (
        len({text_by_id[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.8 * len(text_by_id)
    )
