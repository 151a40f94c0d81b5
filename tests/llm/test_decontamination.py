import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.llm import decontamination, sql
from tablewright.llm.decontamination import find_overlap, winnow, split_words
from tablewright.llm.queries import benchmark_contamination
from tests.llm.support import documents, generate_text, table, with_conflicting_columns
from tests.measuring import get_max_shuffled_rows, written_steps
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    settings,
    collect_tuples,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(table(spark, items, "item_id long, text string"))


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items):
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("gram_words, broadcast", [(5, True), (2, False), (10, True)])
def test_overlap_matches_brute_force(spark, monkeypatch, gram_words, broadcast):
    rng = random.Random(gram_words)

    def make_text(num_words):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é"], [6, 3, 5, 1, 1], k=num_words)
        )

    items = [(size, make_text(size)) for size in (0, 4, 5, 6, 9, 10, 11, 30, 60)]
    items += [(100, "É é"), (101, "a " * 12)]
    rows = [(doc_id, make_text(rng.randint(0, 90))) for doc_id in range(80)] + [
        (99, "a " * 45)
    ]
    rows += [
        (200 + i, f"{make_text(i)} {text}-{make_text(3)}")
        for i, (_, text) in enumerate(items)
    ]
    if not broadcast:
        monkeypatch.setattr(decontamination, "MOST_BROADCAST_FINGERPRINTS", 0)
    with settings(spark, NO_BROADCAST_CONF):
        overlap = find_overlap(
            documents(spark, rows), make_benchmark_df(spark, items), 10, gram_words
        )
        actual = sorted(collect_tuples(overlap.report()))
    assert actual == [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]


def test_job_matches_reference_sql(spark, larger_sample):
    result = benchmark_contamination(spark, larger_sample)
    assert result.filter("contaminated").count()
    assert_matches_sql(result, larger_sample, sql.BENCHMARK_CONTAMINATION)


def test_winnowing_keeps_under_a_third_of_the_windows(spark):
    words_df = documents(spark, [(1, generate_text(1, 6000))]).select(
        split_words(F.col("text")).alias("words")
    )
    assert 6000 / 6 <= winnow(words_df, [10]).count() < 6000 / 3


def test_report_spans_and_clean_documents_handle_edge_cases(spark):
    item_text = generate_text(2, 25)
    nine_word_prefix = " ".join(item_text.split()[:9])
    items = [(1, item_text), (1, item_text), (2, None), (None, "nameless item")]
    documents_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, f"one two {item_text.upper()} three {item_text}"),
            (3, f"one two {item_text.upper()} three {item_text}"),
            (3, nine_word_prefix),
            (None, "a Nameless; item"),
            (4, f"{generate_text(3, 100_000)} {item_text}"),
        ],
    )
    overlap = find_overlap(documents_df, make_benchmark_df(spark, items))
    assert to_multiset(
        overlap.report().withColumn("item_ids", F.size("item_ids"))
    ) == to_multiset(
        [(1, 0, 0, 0), (2, 0, 0, 0), (3, 9, 0, 0), (None, 3, 2, 0), (4, 100_025, 25, 1)]
        + [(3, 53, 50, 1)] * 2
    )
    assert to_multiset(overlap.spans()) == to_multiset(
        [(3, 1, 2, 25), (3, 1, 28, 25), (None, None, 1, 2), (4, 1, 100_000, 25)]
    )
    clean_df = overlap.clean_documents()
    assert clean_df.columns == documents_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(1, None), (2, ""), (3, nine_word_prefix)]
    )


def test_prefix_shared_by_many_items_is_staged_once_per_occurrence(spark):
    prefix = generate_text(1, 10)
    items = [
        (item_id, f"{prefix} {generate_text(item_id + 2, 3)}") for item_id in range(500)
    ]
    overlap = find_overlap(
        documents(spark, [(1, f"{prefix} 0 " * 2000)]), make_benchmark_df(spark, items)
    )
    assert overlap.windows.count() == 2000
    assert collect_tuples(overlap.report()) == [(1, 22_000, 20_000, list(range(500)))]


def test_benchmark_too_large_to_broadcast_shuffles_few_passages(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST_FINGERPRINTS", 0)
    items = [(item_id, generate_text(item_id, 100)) for item_id in range(120)]
    rows = [(1, generate_text(500, 50_000)), (2, items[7][1])]
    with settings(spark, NO_BROADCAST_CONF), written_steps() as steps:
        overlap = find_overlap(documents(spark, rows), make_benchmark_df(spark, items))
    assert 0 < get_max_shuffled_rows(steps, "passage") < 500
    assert sorted(collect_tuples(overlap.report())) == [
        (1, 50_000, 0, []),
        (2, 100, 100, [7]),
    ]


def test_handles_empty_tables(spark):
    rows, empty_rows = [(1, "some words")], []
    assert (
        not find_overlap(documents(spark, empty_rows), make_benchmark_df(spark, rows))
        .report()
        .count()
    )
    report = find_overlap(
        documents(spark, rows), make_benchmark_df(spark, empty_rows)
    ).report()
    assert collect_tuples(report) == [(1, 2, 0, [])]
