import random

import duckdb
import pyarrow as pa
import pytest

from tablewright.llm.line_dedup import dedupe_lines
from tablewright.llm.queries import remove_repeated_lines
from tests.llm.support import documents, generate_text, read_sample_rows
from tests.support import NO_BROADCAST_CONF, to_multiset, settings

DUPLICATE_LINES_SQL = """
SELECT DISTINCT late.place FROM lines early, lines late
WHERE early.place < late.place AND late.line <> ''
  AND CASE WHEN early.line = late.line THEN true
           WHEN abs(length(early.line) - length(late.line)) > $1 THEN false
           WHEN least(length(early.line), length(late.line)) < $2 THEN false
           ELSE levenshtein(early.line, late.line) <= $1 END
"""


def brute_force_deduplicate(rows, max_edits, min_fuzzy_length):
    doc_lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    # DuckDB computes edit distance in bytes, so map each character to a single byte first.
    alphabet = sorted({character for _, line in doc_lines for character in line})
    translation_table = {
        ord(character): code for code, character in enumerate(alphabet, 1)
    }
    assert len(alphabet) < 128
    normalized_lines = [
        line.strip(" \t\r").translate(translation_table) for _, line in doc_lines
    ]
    with duckdb.connect() as conn:
        conn.register(
            "lines",
            pa.table({"place": range(len(doc_lines)), "line": normalized_lines}),
        )
        duplicate_positions = set(
            conn.execute(DUPLICATE_LINES_SQL, [max_edits, min_fuzzy_length]).fetchall()
        )
    retained_lines = {doc_id: [] for doc_id, _ in rows}
    for position, (doc_id, line) in enumerate(doc_lines):
        if (position,) not in duplicate_positions:
            retained_lines[doc_id].append(line)
    return [(doc_id, "\n".join(lines)) for doc_id, lines in retained_lines.items()]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        position = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "𝒳"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    "max_edits, min_fuzzy_length, most_words",
    [(0, 20, 70), (1, 20, 70), (1, 1, 70), (2, 5, 8)],
)
def test_dedupe_lines_matches_brute_force(
    spark, max_edits, min_fuzzy_length, most_words
):
    rng = random.Random(max_edits)
    word_counts = [1, 1, 2, 4, 4, 7, most_words // 4, most_words]
    base_lines = [
        generate_text(seed, num_words, "abé")
        for seed, num_words in enumerate(word_counts)
    ]
    base_lines.append("a" * 40)
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
                for _ in range(5)
            ),
        )
        for doc_id in rng.sample(range(1000), 60)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result_df = dedupe_lines(documents(spark, rows), max_edits, min_fuzzy_length)
        actual = to_multiset(result_df.select("doc_id", "text"))
    assert actual == to_multiset(
        brute_force_deduplicate(rows, max_edits, min_fuzzy_length)
    )


def test_sample_dedup_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(sample, "documents")
    ]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in brute_force_deduplicate(rows, 1, 0)
    ]
    result_df = remove_repeated_lines(spark, sample)
    assert to_multiset(result_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    notice = "All rights reserved, 2024"
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"{notice}\n\nYes\n \n{notice}\r", f"{notice}\n\nYes\n "),
        (4, "All rights reserved, 2025\nYet\n  Yes\nNo", "No"),
        (4, "All rights reserved, 2025\nYet\n  Yes\nNo", "No"),
        (4, "Another text under a taken id", "Another text under a taken id"),
        (5, "All rights reserved, 2035", ""),
        (None, "Last of all\nOnly here", "Only here"),
        (9, f"Last of all\n{long_text}", f"Last of all\n{long_text}"),
        (10, f"{long_text[:150_000]}!{long_text[150_000:]}", ""),
        (11, f"?{long_text}?", f"?{long_text}?"),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    result_df = dedupe_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(
        result_df.select("doc_id", "text", "lines", "row")
    ) == to_multiset([(doc_id, text, "x", "x") for doc_id, _, text in cases])


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    lines = [f"line {i}" for i in range(100_000)]
    docs_df = documents(spark, [(1, "\n".join(lines[::3])), (2, "\n".join(lines))])
    filtered_df = dedupe_lines(docs_df, min_fuzzy_length=20).filter(
        "doc_id = 2 and text != ''"
    )
    assert filtered_df.first().text == "\n".join(
        line for i, line in enumerate(lines) if i % 3
    )


def test_short_lines_are_fuzzy_matched_unless_below_min_fuzzy_length(spark):
    docs_df = documents(spark, [(1, "Share this article\nShare this article!")])
    assert dedupe_lines(docs_df).first().text == "Share this article"
    assert dedupe_lines(docs_df, min_fuzzy_length=20).first().text.endswith("!")


def test_empty_table(spark):
    assert dedupe_lines(documents(spark, [])).count() == 0
