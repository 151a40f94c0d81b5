"""Detect benchmark contamination in training text by winnowing (Schleimer et al., 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share
a fingerprint, so a text has far fewer fingerprints than windows. Identical windows always have the
same fingerprint, so no shared span of at least one window is missed. Training text is joined to
the benchmark on fingerprint. Each hit is expanded into the windows that selected it, these
candidates are verified by exact match, and the matches are merged into maximal spans.

This module uses only built-in column functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.corpus import DOCUMENT_KEY, document_key, to_keyed_rows
from tablewright.llm.staging import stage, stage_with_metrics
from tablewright.operators.combine import join_grouped
from tablewright.operators.reduction import Selection

WINDOW_WORDS = 10
GRAM_WORDS = 5
MOST_BROADCAST_FINGERPRINTS = 4_000_000

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Overlap:
    """The overlap between a corpus and a benchmark, as returned by `find_overlap`.

    ``windows`` has one row per window occurrence, even if several ``item_windows`` rows match it.
    """

    documents: DataFrame
    word_counts: DataFrame
    windows: DataFrame
    item_windows: DataFrame

    def spans(self) -> DataFrame:
        """Return maximal spans: ``doc_id``, ``item_id``, ``first_word`` (0-based), ``n_words``."""
        partition_cols = ["doc_id", *DOCUMENT_KEY, "item_id"]
        window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
        is_new_span = F.coalesce(
            F.col("start") > _max_previous_window_end(partition_cols), F.lit(True)
        )
        item_matches = self.windows.join(self.item_windows, "window").withColumn(
            "is_new", is_new_span
        )
        with_span_ids = item_matches.withColumn(
            "span", F.count_if("is_new").over(window_spec)
        )
        spans = with_span_ids.groupBy(*partition_cols, "span").agg(
            F.min("start").alias("first_word"),
            (F.max("end") - F.min("start")).alias("n_words"),
        )
        return spans.select("doc_id", "item_id", "first_word", "n_words")

    def report(self) -> DataFrame:
        """Return contamination statistics for each input row.

        Columns are ``doc_id``, ``n_words``, ``n_hit`` (matched words) and sorted ``item_ids``.
        """
        newly_covered_words = F.col("end") - F.least(
            "end", F.greatest("start", _max_previous_window_end(DOCUMENT_KEY))
        )
        coverage = self.windows.select(
            *DOCUMENT_KEY, "window", newly_covered_words.alias("fresh_words")
        )
        coverage_by_window = coverage.groupBy(*DOCUMENT_KEY, "window").agg(
            F.sum("fresh_words").alias("words")
        )
        items_by_window = self.item_windows.groupBy("window").agg(
            F.collect_set("item_id").alias("items")
        )
        # Count a window's words only for its first item to avoid double counting.
        exploded = join_grouped(coverage_by_window, items_by_window, "window").select(
            "*", F.posexplode_outer("items")
        )
        hits = exploded.groupBy(*DOCUMENT_KEY).agg(
            F.sum(F.when(F.zeroifnull("pos") == 0, F.col("words"))).alias("n_hit"),
            F.collect_set("col").alias("item_ids"),
        )
        return self.word_counts.join(hits, DOCUMENT_KEY, "left").select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the rows that contain no benchmark window, preserving all columns."""
        contaminated_keys = stage(self.windows.select(*DOCUMENT_KEY).distinct())
        return (
            to_keyed_rows(self.documents)
            .join(contaminated_keys, DOCUMENT_KEY, "left_anti")
            .select("row.*")
        )


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> Overlap:
    """Find every run of ``window_words`` words in ``documents`` that occurs in a benchmark item.

    ``benchmark`` needs ``item_id`` and ``text`` columns. An item shorter than ``window_words`` is
    treated as a single window. The result is exact for texts of any length. ``gram_words`` only
    affects performance: small values give fewer fingerprints, large values fewer false positives.

    Null and empty texts have no words and are always clean. If the benchmark is empty, every
    document is clean. Documents with null or duplicate ids are evaluated on their own text, and
    every duplicate row is reported. Benchmark rows that share an id form one item. Items with a
    null id count towards matched words but are not listed. Other columns are ignored. An empty
    corpus produces no rows.
    """
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words"))
    benchmark_windows, metrics = stage_with_metrics(
        _build_item_windows(items, window_words, gram_words),
        lengths=F.collect_set("length"),
        count=F.count("*"),
    )
    benchmark_fingerprints = benchmark_windows.select(
        "fingerprint", F.lit(True).alias("is_hit")
    ).distinct()
    tokenized = documents.select(
        "doc_id", *document_key(), split_words(F.col("text")).alias("words")
    )
    fingerprints = winnow(
        tokenized, sorted(metrics["lengths"]) or [window_words], gram_words
    )
    if metrics["count"] <= MOST_BROADCAST_FINGERPRINTS:
        # Keep one row per document for its word count, so the corpus is tokenized only once.
        flagged = fingerprints.join(
            F.broadcast(benchmark_fingerprints), "fingerprint", "left"
        )
        staged = stage(flagged.filter("is_hit or is_first"))
        hits = staged.filter("is_hit")
        word_counts = staged.filter("is_first")
    else:
        # Prefilter with a bounded-size bitmap to drop nearly all non-matches before the shuffle.
        selection = Selection.of(benchmark_fingerprints, "fingerprint")
        hits = selection.sift(fingerprints, "fingerprint").join(
            selection.rows, "fingerprint"
        )
        word_counts = tokenized.withColumn("n_words", F.size("words"))

    offset = F.explode(F.sequence(F.lit(0), F.size("passage") - F.col("length")))
    exploded_hits = hits.withColumn("step", offset)
    window = F.array_join(F.slice("passage", F.col("step") + 1, F.col("length")), " ")
    start = F.col("start") + F.col("step")
    candidates = exploded_hits.select(
        "doc_id",
        *DOCUMENT_KEY,
        start.alias("start"),
        (start + F.col("length")).alias("end"),
        window.alias("window"),
    )
    return Overlap(
        documents,
        word_counts=word_counts.select("doc_id", *DOCUMENT_KEY, "n_words"),
        windows=stage(candidates.join(benchmark_windows, "window", "left_semi")),
        item_windows=benchmark_windows.select("window", "item_id"),
    )


def split_words(text: Column) -> Column:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def winnow(
    texts: DataFrame, lengths: Sequence[int], gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Compute winnowing fingerprints of the ``words`` array for each given window length.

    Each output row keeps the other input columns and adds ``n_words``, ``length``,
    ``fingerprint``, the ``start`` of the first window that selects the fingerprint, and the
    ``passage`` covering all windows that could select it. One row per text is flagged
    ``is_first``; its fingerprint is null if the text is too short for any window.
    """
    gram_sizes = {length: min(gram_words, length) for length in lengths}
    hashed = texts.withColumns(
        {f"grams_{size}": _gram_hashes(size) for size in gram_sizes.values()}
    )
    window_configs = [
        F.struct(
            F.lit(length).alias("length"),
            F.lit(length - size + 1).alias("width"),
            F.col(f"grams_{size}").alias("grams"),
        )
        for length, size in gram_sizes.items()
    ]
    start, length, width, grams = map(F.col, ("start", "length", "width", "grams"))
    windows = hashed.select("*", F.inline_outer(F.array(*window_configs))).withColumn(
        "start", F.explode_outer(_start_positions(length))
    )
    min_hash = F.array_min(F.slice(grams, start + 1, width))
    fingerprint = F.col("fingerprint")
    is_first = F.coalesce(start, F.lit(0)) == 0
    # Select a new fingerprint when the minimum hash has just left or entered the sliding window.
    has_min_left = F.get(grams, start - 1) <= fingerprint
    has_min_entered = F.get(grams, start + width - 1) == fingerprint
    return (
        windows.withColumn("fingerprint", min_hash)
        .filter(is_first | has_min_left | has_min_entered)
        .select(
            *(name for name in texts.columns if name != "words"),
            F.size("words").alias("n_words"),
            (is_first & (length == min(lengths))).alias("is_first"),
            "length",
            "fingerprint",
            "start",
            F.slice("words", start + 1, length + width - 1).alias("passage"),
        )
    )


def _build_item_windows(
    items: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the distinct windows of each benchmark item, with their length and fingerprint."""
    length = F.least(F.size("words"), F.lit(window_words))
    windows = (
        items.withColumn(
            "start", F.explode(F.when(length > 0, _start_positions(length)))
        )
        .select("item_id", F.slice("words", F.col("start") + 1, length).alias("words"))
        .distinct()
    )
    return windows.select(
        "item_id",
        F.size("words").alias("length"),
        F.array_join("words", " ").alias("window"),
        # Hash the whole window if it is shorter than one k-gram.
        F.coalesce(F.array_min(_gram_hashes(gram_words)), F.xxhash64("words")).alias(
            "fingerprint"
        ),
    )


def _start_positions(length: Column | int) -> Column:
    """Return the start index of each ``length``-word run in ``words``, or null if none fits."""
    return F.when(
        F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length)
    )


def _gram_hashes(size: int) -> Column:
    words = F.col("words")
    return F.transform(
        _start_positions(size),
        lambda start: F.xxhash64(*(words[start + offset] for offset in range(size))),
    )


def _max_previous_window_end(owner: Sequence[str]) -> Column:
    """Return the maximum ``end`` of the preceding windows, partitioned by the ``owner`` columns."""
    window_spec = Window.partitionBy(*owner).orderBy("start", "end")
    return F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
