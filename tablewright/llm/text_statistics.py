"""Language-agnostic text statistics as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes whose frequency is measured as a fraction of the text length.
_CHARACTER_CLASSES = {
    "capital_share": r"\p{Lu}",
    "digit_share": r"[0-9]",
    "pause_share": r"[.,;:]",
    "exclamation_share": r"[!?]",
    "symbol_share": r"[#$%&*+/<=>@\[\\\]^_`{|}~]",
}
_REPEATED_WORD = r"\s(\S++)(?=\s\1(?!\S))"
_TERMINAL_PUNCTUATION = r"[.!?\"](?=\r?\n|\z)"


def text_statistics(text: Column) -> dict[str, Column]:
    """Return full-text statistics by name as non-null doubles. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.array_remove(F.split(text, "\n"), "")
    n_chars = F.length(text)
    n_words = F.size(words)
    n_lines = F.size(lines)
    n_distinct_words = F.size(F.array_distinct(words))
    statistics = {
        "words": n_words.cast("double"),
        "characters_per_word": _ratio(n_chars, n_words),
        "words_per_line": _ratio(n_words, n_lines),
        "distinct_word_share": _ratio(n_distinct_words, n_words),
        # Unlike the raw type-token ratio, this barely decreases as ordinary prose gets longer.
        "vocabulary_growth": F.log(n_distinct_words + 2) / F.log(n_words + 2),
        "echoed_word_share": _ratio(
            F.regexp_count(text, F.lit(_REPEATED_WORD)), n_words
        ),
        "distinct_line_share": _ratio(F.size(F.array_distinct(lines)), n_lines),
        "finished_line_share": _ratio(
            F.regexp_count(text, F.lit(_TERMINAL_PUNCTUATION)), n_lines
        ),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        n_unmatched = F.length(F.regexp_replace(text, pattern, ""))
        statistics[name] = _ratio(n_chars - n_unmatched, n_chars)
    return statistics


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
