"""Test the source divergence audit against a brute-force reference. All text is synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.divergence import TermProfiles, profile_sources
from tablewright.llm.queries import audit_source_divergence
from tablewright.llm.sql import SOURCE_DIVERGENCE
from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    settings,
    collect_tuples,
)

SCHEMA = "lang string, source string, text string"
# The last two words sort in opposite orders in UTF-8 and UTF-16.
WORDS = "a B b É é aÉ x_y it's 4z wc wd we wf wg wh wi wj ａ \U00020bb7".split()


def brute_force_divergence(
    rows: list[tuple], min_documents: int, top: int
) -> tuple[list, list]:
    def tokenize(text: str) -> list[str]:
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )

    def compute_distribution(counts: Counter) -> dict:
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    def rank_by_score(scores: dict) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (lang, source, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    rows = [
        (lang or "", source or "", tokenize(text or "")) for lang, source, text in rows
    ]
    distances, distinctive_terms = [], []
    for lang in {row[0] for row in rows}:
        lang_docs = [row[1:] for row in rows if row[0] == lang]
        doc_frequencies = Counter(term for _, words in lang_docs for term in set(words))
        vocabulary = [
            term for term in doc_frequencies if doc_frequencies[term] >= min_documents
        ]
        counts = defaultdict(Counter)
        for source, words in lang_docs:
            counts[source].update(words)
        q, p = compute_distribution(sum(counts.values(), Counter())), {
            s: compute_distribution(counts[s]) for s in counts
        }
        for source in counts:
            other_sources = counts.keys() - {source}
            distances += rank_by_score(
                {
                    s: sum(abs(p[source][t] - p[s][t]) for t in vocabulary)
                    for s in other_sources
                }
            )
            overrepresented = (
                t for t in vocabulary if counts[source][t] and p[source][t] > q[t]
            )
            distinctive_terms += rank_by_score(
                {t: p[source][t] - q[t] for t in overrepresented}
            )[:top]
    return distances, distinctive_terms


def test_rankings_match_brute_force_for_any_tile_size(spark):
    rng = Random(0)
    rows = [
        (
            rng.choice(["en", "de", None, ""]),
            rng.choice([None, *"pppqrs", *WORDS[-2:]]),
            " ".join(rng.choices(WORDS, k=rng.randrange(7))),
        )
        for _ in range(200)
    ]
    rows += [rows[0]] * 3 + [
        ("en", "long", "wc, B! " * 100_000),
        ("en", "even", " ".join(WORDS)),
    ]
    rows += [
        ("en", "mute", None),
        ("en", "still", "12 ..."),
        ("fr", "p", "rare"),
        ("fr", "q", ""),
    ]
    rows.append(("it", "p", "a"))
    expected_distances, expected_terms = brute_force_divergence(
        rows, min_documents=3, top=4
    )
    profiles = profile_sources(
        with_conflicting_columns(table(spark, rows, SCHEMA)), min_documents=3
    )
    assert ("fr", "p", "q", 0, 1) in expected_distances
    assert to_multiset(profiles.source_distances()) == to_multiset(expected_distances)
    with settings(spark, NO_BROADCAST_CONF):
        assert to_multiset(
            profiles.source_distances(tile_terms=3, tile_sources=2)
        ) == to_multiset(expected_distances)
        assert to_multiset(profiles.distinctive_terms(top=4)) == to_multiset(
            expected_terms
        )


def test_distinctive_terms_breaks_ties_across_cells_and_keeps_large_counts_exact(spark):
    scale = 10**15
    counts = [
        ("d", 3, 4),
        ("b", 3, 4),
        ("c", 2, 2),
        ("a", 2, 2),
        ("e", 5, 5),
        ("f", 1, 15),
    ]
    group_columns = {"lang": F.lit("en"), "source": F.lit("p")}
    profiles = TermProfiles(
        table(
            spark,
            [
                (term, source_count * scale, lang_count * scale)
                for term, source_count, lang_count in counts
            ],
            "term string, count long, lang_count long",
        ).withColumns(group_columns),
        table(
            spark,
            [(16 * scale, 32 * scale, 6)],
            "total long, lang_total long, terms long",
        ).withColumns(group_columns),
        prior_count=0,
    )
    actual = collect_tuples(
        profiles.distinctive_terms(top=4).orderBy("rank").select("term", "value")
    )
    assert actual == [("e", 156_250_000), *((term, 62_500_000) for term in "abc")]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_input_returns_empty_results(spark, rows):
    profiles = profile_sources(table(spark, rows, SCHEMA))
    assert (
        profiles.source_distances().isEmpty() and profiles.distinctive_terms().isEmpty()
    )


def test_job_matches_reference_sql(spark, larger_sample):
    audit = audit_source_divergence(spark, larger_sample)
    assert_matches_sql(audit, larger_sample, SOURCE_DIVERGENCE)
