import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tablewright.llm.corpus import read_table
from tablewright.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    pack_sequences,
)
from tablewright.llm.queries import pack_training_sequences
from tablewright.llm.token_store import write_token_store
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import to_multiset, collect_tuples


def make_lengths_df(spark, rows):
    schema = "doc_id long, source string, cluster long, n_tokens int"
    return with_conflicting_columns(table(spark, rows, schema))


def validate_and_count_bins(pieces_df, expected_token_counts, capacity):
    """Assert each token is packed once with no source or cluster conflicts; return the bin count."""
    bins = defaultdict(list)
    token_counts = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.doc_offset):
        assert (
            piece.doc_offset == token_counts[piece.doc_id]
            and piece.doc_offset % capacity == 0
        )
        token_counts[piece.doc_id] += piece.n_tokens
        bins[piece.bin_id].append(piece)
    assert token_counts == expected_token_counts
    for bin_pieces in bins.values():
        bin_load = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == bin_load
            bin_load += piece.n_tokens
        assert bin_load <= capacity
        assert len({piece.source for piece in bin_pieces}) == len(bin_pieces)
        assert len({piece.cluster for piece in bin_pieces}) == len(bin_pieces)
    return len(bins)


BITS = st.sampled_from([0, 1, 2, 4])


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=60))
def test_assigns_each_piece_to_best_fit_compatible_bin(pieces):
    bins = defaultdict(list)
    for piece, (bin_id, offset) in zip(pieces, pack_best_fit(pieces, 10), strict=True):
        size, source, cluster = piece
        compatible_loads = {
            candidate_id: sum(packed[0] for packed in bins[candidate_id])
            for candidate_id in bins
            if not any(
                source & packed[1] or cluster & packed[2]
                for packed in bins[candidate_id]
            )
        }
        feasible_loads = [
            load for load in compatible_loads.values() if load + size <= 10
        ]
        assert offset == max(feasible_loads, default=0)
        assert (
            compatible_loads[bin_id] == offset if feasible_loads else bin_id not in bins
        )
        bins[bin_id].append(piece)


def test_conflicting_piece_falls_back_to_next_best_bin(spark):
    rows = [(1, "a", 1, 8), (2, "b", 2, 7), (3, "c", 3, 6), (4, "a", 2, 2)]
    pieces_df = pack_sequences(make_lengths_df(spark, rows), capacity=10).orderBy(
        "doc_id"
    )
    assert collect_tuples(pieces_df.select("bin_id", "bin_offset")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 6),
    ]


def test_packs_skewed_source_and_cluster_across_pools(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            f"s{i % 17}" if i % 3 else "hot",
            0 if i % 3 == 1 else i,
            rng.randint(1, 250),
        )
        for i in range(1, 1500)
    ]
    pieces_df = pack_sequences(
        make_lengths_df(spark, rows), capacity=100, pool_documents=400
    )
    num_bins = validate_and_count_bins(pieces_df, {row[0]: row[3] for row in rows}, 100)
    lower_bound = sum(row[3] for row in rows) / 100
    assert num_bins < 1.05 * lower_bound
    assert to_multiset(pieces_df) == to_multiset(
        pack_sequences(make_lengths_df(spark, rows[::-1]).repartition(7), 100, 400)
    )


def test_higher_pieces_per_source_fills_bins_despite_source_skew(spark):
    lengths_df = make_lengths_df(
        spark, [(i, f"s{i}" if i >= 100 else "hot", i, 10) for i in range(300)]
    )
    for source_limit, expected_bins in [(1, 100), (4, 30)]:
        pieces_df = pack_sequences(
            lengths_df, capacity=100, pieces_per_source=source_limit
        )
        source_counts = pieces_df.groupBy("bin_id", "source").count().collect()
        assert sum(row["count"] for row in source_counts) == 300
        assert max(row["count"] for row in source_counts) == source_limit
        assert len({row.bin_id for row in source_counts}) == expected_bins


def test_near_duplicates_can_be_packed_into_separate_bins(spark, tmp_path):
    base_text = generate_text(1, 100)
    rows = [
        (1, "a", base_text),
        (2, "b", f"{base_text} "),
        (2, "b", f"{base_text} "),
        (None, "c", "no id"),
    ]
    docs_df = table(spark, rows, "doc_id long, source string, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for separate in (False, True):
        pieces_df = pack_training_sequences(
            spark, str(tmp_path), separate_near_duplicates=separate
        )
        assignments = collect_tuples(pieces_df.select("doc_id", "bin_id"))
        assert (
            len(assignments) == 3
            and (dict(assignments)[1] != dict(assignments)[2]) == separate
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, 3),
        (2, None, None, 3),
        (2, None, None, 3),
        (None, "a", 1, 2),
    ]
    rows += [(3, "a", 2, 0), (4, "a", 3, None), (5, "a", 4, 20)]
    pieces_df = pack_sequences(make_lengths_df(spark, rows), capacity=10)
    assert to_multiset(
        pieces_df.select("doc_id", "bin_id", "bin_offset", "n_tokens")
    ) == to_multiset(
        [(5, 0, 0, 10), (5, 1, 0, 10), (1, 2, 0, 3), (2, 2, 3, 3), (None, 2, 6, 2)]
    )
    assert pack_sequences(make_lengths_df(spark, [])).count() == 0


def test_packs_null_empty_and_long_texts(spark, vocabulary):
    rows = [(1, "a", None), (2, "b", ""), (3, "c", "word" + " word" * 9999)]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string")
    )
    assert (
        validate_and_count_bins(
            pack_documents(docs_df, vocabulary), {1: 1, 2: 1, 3: 10_001}, 2048
        )
        == 5
    )


def test_planned_sequences_are_filled_from_a_token_store(spark, output, vocabulary):
    rows = [(1, "a", "one two three four five"), (2, "b", "six")]
    docs_df = table(spark, rows, "doc_id long, source string, text string")
    store = write_token_store(docs_df, output, vocabulary, end_id=2)
    sequences_df = fill_sequences(
        pack_documents(docs_df, vocabulary, 4), store.fetch(docs_df)
    )
    long_doc_tokens = store[1].tolist()
    short_doc_tokens = store[2].tolist()
    assert sorted(collect_tuples(sequences_df)) == [
        (0, long_doc_tokens[:4], [1], [0]),
        (1, long_doc_tokens[4:] + short_doc_tokens, [1, 2], [0, 2]),
    ]


@pytest.mark.parametrize("other_id", [1, None])
def test_fill_sequences_raises_when_tokens_do_not_match_plan(
    spark, output, vocabulary, other_id
):
    rows = [(1, "a", "one two three"), (other_id, "b", "four")]
    docs_df = table(spark, rows, "doc_id long, source string, text string")
    store = write_token_store(docs_df, output, vocabulary, end_id=2)
    with pytest.raises(PySparkException, match="planned tokens"):
        fill_sequences(
            pack_documents(docs_df, vocabulary), store.fetch(docs_df)
        ).collect()


def test_packing_job_matches_brute_force_best_fit(spark, sample, vocabulary):
    docs_df = read_table(spark, sample, "documents")
    rows = collect_tuples(
        docs_df.select(
            "doc_id", "source", "text", vocabulary.count_tokens(docs_df.text) + 1
        )
    )
    full_bins, bins = [
        (doc_id,) for doc_id, *_, size in rows for _ in range(size // 2048)
    ], []
    for doc_id, source, text, size in sorted(
        rows, key=lambda row: (-(row[3] % 2048), row[0])
    ):
        if remainder := size % 2048:
            candidates = (
                b for b in bins if b[0] >= remainder and not b[1] & {source, text}
            )
            free_space, conflict_keys, doc_ids = best_bin = min(
                candidates, key=lambda b: b[0], default=(2048, set(), ())
            )
            bins = [b for b in bins if b is not best_bin]
            bins.append(
                (
                    free_space - remainder,
                    conflict_keys | {source, text},
                    (*doc_ids, doc_id),
                )
            )
    actual_bins = defaultdict(tuple)
    for piece in pack_training_sequences(spark, sample).orderBy("bin_offset").collect():
        actual_bins[piece.bin_id] += (piece.doc_id,)
    assert to_multiset(list(actual_bins.values())) == to_multiset(
        full_bins + [doc_ids for *_, doc_ids in bins]
    )


def test_sample_bin_utilization_exceeds_98_percent(spark, larger_sample, vocabulary):
    docs_df = read_table(spark, larger_sample, "documents")
    token_counts = dict(
        collect_tuples(
            docs_df.select("doc_id", vocabulary.count_tokens(docs_df.text) + 1)
        )
    )
    num_bins = validate_and_count_bins(
        pack_training_sequences(spark, larger_sample), token_counts, 2048
    )
    assert sum(token_counts.values()) > 0.98 * 2048 * num_bins
