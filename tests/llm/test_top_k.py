import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tablewright.llm import sql, top_k
from tablewright.llm.queries import nearest_embeddings
from tablewright.llm.top_k import quantize, top_k_search
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, collect_tuples


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    matches = []
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in others
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("slices, block_bytes", [(2, 1 << 20), (5, 8 * 12 * 30)])
def test_matches_brute_force_with_ties_duplicates_and_negatives(
    spark, slices, block_bytes
):
    rng = random.Random(slices)
    rows = [(vec_id, [rng.randint(-9, 9) for _ in range(12)]) for vec_id in range(2000)]
    rows += [(vec_id, [7, -8] * 6) for vec_id in range(2000, 3000)] + [(3000, [0] * 12)]
    queries = rows[::60]
    result_df = top_k_search(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        slices,
        block_bytes,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(queries, rows, 5))


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(spark):
    valid_rows = [
        (1, [-3, -4]),
        (2, [2**30 + 1, 5]),
        (3, [2**30 + 3, 1]),
        (4, [2]),
        (5, []),
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (4, [9, 9]),
            (6, None),
            (7, [1, None]),
            (None, [1]),
        ],
    )
    assert to_multiset(top_k_search(df, df, 5)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_scores_are_exact_within_long_range_and_raise_on_overflow(spark):
    queries = [(0, [2 * 10**9, 2 * 10**9])]
    rows = list(
        enumerate([[2 * 10**9], [3 * 10**9 + 1], [2**62, 7 - 2**62], [0, -(2**32)]], 1)
    )
    result_df = top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 3
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(queries, rows, 3))
    with pytest.raises(PythonException, match="beyond the range of a long"):
        top_k_search(
            make_vectors_df(spark, queries),
            make_vectors_df(spark, [(1, [2**62, 0])]),
            3,
        )


def test_stages_few_pairs_without_losing_matches_for_low_norm_vectors(
    spark, monkeypatch
):
    rng = random.Random(0)
    staged_counts = []
    original_stage = top_k.stage
    rows = [
        (vec_id, [rng.randint(-9, 9) * (vec_id % 50) for _ in range(16)])
        for vec_id in range(6000)
    ]
    monkeypatch.setattr(
        top_k,
        "stage",
        lambda df: staged_counts.append(df.count()) or original_stage(df),
    )
    result_df = top_k_search(
        make_vectors_df(spark, rows[::299]), make_vectors_df(spark, rows), 5
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows[::299], rows, 5)
    )
    assert max(staged_counts) < 5 * result_df.count()


def test_empty_tables(spark):
    single_row_df = make_vectors_df(spark, [(1, [1, 2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k_search(single_row_df, empty_df, 5).count()
        == top_k_search(empty_df, single_row_df, 5).count()
        == 0
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = table(spark, list(enumerate(vectors)), "id int, vector array<float>").orderBy(
        "id"
    )
    actual = [row[0] for row in collect_tuples(df.select(quantize(F.col("vector"))))]
    assert actual == [[128, -1], [], None, None, None, None, None]


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        nearest_embeddings(spark, sample), sample, sql.NEAREST_EMBEDDINGS
    )
