import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.queries import group_near_duplicates
from tablewright.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tablewright.llm.staging import stage
from tests.llm.support import documents, generate_text, read_sample_rows, table
from tests.measuring import run_and_get_plan_nodes, get_metric_values, written_steps
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    executed_plan,
    settings,
    collect_tuples,
)

# Lower the AQE thresholds to detect skew in test data; split only where no extra shuffle is needed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def is_near_duplicate(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 4


@given(st.sets(st.integers(0, 63), max_size=6))
def test_both_mask_levels_cover_any_difference_within_hamming_radius(bits):
    difference = sum(1 << bit for bit in bits)
    radius = len(bits)
    coarse_mask = next(mask for mask in covering_masks(radius) if not mask & difference)
    assert any(
        not fine_mask & difference for fine_mask in covering_masks(radius, coarse_mask)
    )


def test_second_level_masks_exclude_at_most_16_bits():
    fine_masks = (
        mask
        for coarse_mask in covering_masks(4)
        for mask in covering_masks(4, coarse_mask)
    )
    assert min((mask % 2**64).bit_count() for mask in fine_masks) >= 64 - 16


@pytest.mark.parametrize("crowded_bucket", [3, 1000])
def test_hamming_edge_components_match_brute_force(spark, crowded_bucket):
    rng, fingerprints = random.Random(1), set()
    for _ in range(6):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    actual_edges = set(
        collect_tuples(find_hamming_edges(fingerprints_df, 4, crowded_bucket))
    )
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_sample_groups_match_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(fingerprints, reference_edges)
    assert reference_edges
    assert to_multiset(group_near_duplicates(spark, sample)) == to_multiset(
        [
            (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
            for doc_id, fingerprint in fingerprints.items()
        ]
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(3, 70_000)
    expected = [
        (1, None, 1),
        (2, " \t\n", 1),
        (3, "Two\x0bWords", 3),
        (3, "Two\x0bWords", 3),
        (None, "two words", 3),
        (4, "TWO\xa0WÖRDS", 4),
        (None, "all on its own", None),
        (6, long_text, 5),
        (5, long_text + " and a new ending", 5),
    ]
    docs_df = documents(spark, [row[:2] for row in expected])
    signed_fingerprints = [
        (reference_simhash(text) + 2**63) % 2**64 - 2**63 for _, text, _ in expected
    ]
    assert to_multiset(near_duplicate_groups(docs_df)) == to_multiset(
        [
            (doc_id, fingerprint, group_id)
            for (doc_id, _, group_id), fingerprint in zip(expected, signed_fingerprints)
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (4,), (5,), (None,)]
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    docs_df = stage(
        documents(
            spark, [(doc_id, generate_text(doc_id % 50, 30)) for doc_id in range(60)]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in executed_plan(deduped_df)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset([*zip(range(50))])


@pytest.mark.parametrize("doc_id", [7, None])
def test_aqe_skew_join_applies_to_heavily_duplicated_row(spark, doc_id):
    unique_rows = [(i, generate_text(i, 30)) for i in range(10, 60)]
    docs_df = documents(spark, [(doc_id, generate_text(1, 30))] * 20_000 + unique_rows)
    deduped_df = drop_near_duplicates(docs_df)
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = executed_plan(deduped_df)
    assert plan.count("Join(skew=true)") == 2
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(doc_id, generate_text(1, 30)), *unique_rows]
    )


def test_fingerprints_are_not_broadcast_once_per_mask(spark):
    rows = [
        (doc_id, generate_text(doc_id % 180, 400) + f" end{doc_id}")
        for doc_id in range(200)
    ]
    with written_steps() as plan_nodes:
        groups_df = near_duplicate_groups(documents(spark, rows))
    assert max(
        get_metric_values(plan_nodes, "BroadcastExchange", "numOutputRows")
    ) <= len(rows)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    assert dict(
        collect_tuples(groups_df.drop("fingerprint"))
    ) == reference_connected_components(fingerprints, reference_edges)


def test_singleton_groups_are_not_broadcast(spark):
    groups_df = near_duplicate_groups(
        documents(spark, [(n, generate_text(n % 195, 30)) for n in range(200)])
    )
    broadcast_row_counts = get_metric_values(
        run_and_get_plan_nodes(groups_df), "BroadcastExchange", "numOutputRows"
    )
    assert max(broadcast_row_counts) <= 5
    assert dict(collect_tuples(groups_df.drop("fingerprint"))) == {
        n: n % 195 for n in range(200)
    }


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
