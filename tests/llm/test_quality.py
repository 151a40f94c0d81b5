import math
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.corpus import in_fold, read_table
from tablewright.llm.quality import Condition, RuleEnsemble, fit_rule_ensemble
from tablewright.llm.queries import score_quality
from tablewright.llm.text_statistics import text_statistics
from tests.llm.support import documents, generate_text, read_sample_rows, table
from tests.support import to_multiset, executed_plan, collect_tuples


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def test_text_statistics_match_expected_values(spark):
    stat_columns = [
        column.alias(name) for name, column in text_statistics(F.col("text")).items()
    ]
    docs_df = documents(spark, [(1, "Go on on #1!\n\nÉh,\nÉh,"), (2, None)]).orderBy(
        "doc_id"
    )
    text_stats, null_stats = docs_df.select(stat_columns).collect()
    assert text_stats.asDict() == pytest.approx(
        {
            "words": 6,
            "characters_per_word": 21 / 6,
            "words_per_line": 2,
            "distinct_word_share": 4 / 6,
            "vocabulary_growth": math.log(6) / math.log(8),
            "echoed_word_share": 2 / 6,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 1 / 3,
            "capital_share": 3 / 21,
            "digit_share": 1 / 21,
            "pause_share": 2 / 21,
            "exclamation_share": 1 / 21,
            "symbol_share": 1 / 21,
        }
    )
    assert set(null_stats) == {0, 1}


def test_rules_compile_to_native_expression_and_score_edge_case_rows(spark):
    is_long = Condition("words", True, 2)
    has_low_capital_share = Condition("capital_share", False, 0.5)
    ensemble = RuleEnsemble(
        -1.0, {(is_long, has_low_capital_share): 3.0, (is_long,): -0.5}
    )
    cases = [
        (1, None, -1),
        (2, "", -1),
        (None, "A B C", -1.5),
        (3, generate_text(1, 100_000), 1.5),
    ]
    cases += [(4, "a b c", 1.5)] * 2
    scored_df = ensemble.score(documents(spark, [case[:2] for case in cases]))
    assert to_multiset(scored_df.select("doc_id", "words", "score")) == to_multiset(
        [(doc_id, "x", 1 / (1 + math.exp(-log_odds))) for doc_id, _, log_odds in cases]
    )
    plan = executed_plan(scored_df)
    assert "Python" not in plan and "array_distinct" not in plan
    assert (
        str(ensemble).splitlines()[1] == "+3.000 if words > 2 and capital_share <= 0.5"
    )


def test_learns_conjunction_with_few_rules(spark):
    def make_text(doc_id):
        text = generate_text(doc_id, 60 if doc_id % 2 else 8)
        return text.upper() if doc_id % 3 == 0 else text

    def is_high_quality(doc_id):
        return doc_id % 2 == 1 and doc_id % 3 != 0

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    train_labels = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(300)]
    train_labels += [(None, 1), (301, None), (302, 7), (999, 0), (1, 1)]
    ensemble = fit_rule_ensemble(
        docs_df, make_labels_df(spark, train_labels), trees=10, lasso_penalty=0.01
    )
    held_out_scores = collect_tuples(
        ensemble.score(docs_df.filter("doc_id >= 300")).select("doc_id", "score")
    )
    assert all(
        (score > 0.5) == is_high_quality(doc_id) for doc_id, score in held_out_scores
    )
    assert 0 < len(ensemble.weights) < 20


@pytest.mark.parametrize(
    "taught, max_examples, score",
    [
        ([], 9, 1 / 2),
        ([1, 1, 1], 9, 4 / 5),
        ([1, 1, 1], 2, 3 / 4),
        ([1, 0, 0], 9, 2 / 5),
    ],
)
def test_falls_back_to_base_rate_without_predictive_rules(
    spark, taught, max_examples, score
):
    docs_df = documents(spark, [(doc_id, "the same text") for doc_id in range(3)])
    ensemble = fit_rule_ensemble(
        docs_df, make_labels_df(spark, list(enumerate(taught))), max_examples, trees=2
    )
    assert to_multiset(ensemble.score(docs_df).select("score")) == to_multiset(
        [(score,)] * 3
    )
    assert ensemble.score(documents(spark, [])).count() == 0


def reference_statistics(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line]
    num_words, num_lines, num_chars = (
        max(len(parts), 1) for parts in (words, lines, text)
    )
    char_classes = {
        "capital": str.isupper,
        "digit": "0123456789".count,
        "pause": ".,;:".count,
        "exclamation": "!?".count,
        "symbol": "#$%&*+/<=>@[\\]^_`{|}~".count,
    }
    return {
        f"{name}_share": sum(map(predicate, text)) / num_chars
        for name, predicate in char_classes.items()
    } | {
        "words": len(words),
        "characters_per_word": len(text) / num_words,
        "words_per_line": len(words) / num_lines,
        "distinct_word_share": len(set(words)) / num_words,
        "vocabulary_growth": math.log(len(set(words)) + 2) / math.log(len(words) + 2),
        "echoed_word_share": sum(
            previous == current for previous, current in pairwise(words[1:])
        )
        / num_words,
        "distinct_line_share": len(set(lines)) / num_lines,
        "finished_line_share": len(re.findall(r'[.!?"]\r?$', text, re.MULTILINE))
        / num_lines,
    }


def test_scores_match_reference_and_ignore_held_out_labels(
    spark, sample, tmp_path, monkeypatch
):
    ensembles = []

    def fit_and_capture(*args):
        ensembles.append(fit_rule_ensemble(*args))
        return ensembles[-1]

    def compute_reference_score(text):
        stats = reference_statistics(text)
        log_odds = ensembles[0].intercept
        for rule, weight in ensembles[0].weights.items():
            log_odds += weight * all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        return 1 / (1 + math.exp(-log_odds))

    monkeypatch.setattr(queries, "fit_rule_ensemble", fit_and_capture)
    scores = dict(
        collect_tuples(score_quality(spark, sample).select("doc_id", "score"))
    )
    expected = {
        row["doc_id"]: compute_reference_score(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    assert ensembles[0].weights and scores == pytest.approx(expected)

    flipped_quality = F.when(in_fold(0, 5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = read_table(spark, sample, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert (
        dict(
            collect_tuples(
                score_quality(spark, str(tmp_path)).select("doc_id", "score")
            )
        )
        == scores
    )


def test_held_out_accuracy(spark, larger_sample):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(larger_sample, "labels")
    }
    rows = collect_tuples(score_quality(spark, larger_sample))
    assert len(rows) == len(read_sample_rows(larger_sample, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    label_pairs = np.array(
        [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    )
    assert np.mean(label_pairs[:, 0] == label_pairs[:, 1]) > max(
        0.92, label_pairs[:, 0].mean()
    )
