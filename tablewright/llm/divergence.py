"""Measure vocabulary divergence between the sources of a language in exact integer arithmetic.

A group is a (language, source) pair. Every term in a language's vocabulary has a smoothed share
(relative frequency, in parts per billion) in each group and in the language as a whole.

A term's score in a group depends only on its count in the group and its count in the language.
Terms with the same counts are therefore aggregated into cells, which leaves far fewer rows to
rank. Cells with equal scores are merged, ranks come from their cumulative sizes, and only the
top-ranked cells are expanded back into terms.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import release_freed_memory
from tablewright.llm.staging import stage
from tablewright.operators.combine import join_grouped

MIN_DOCUMENTS = 30
PRIOR_COUNT = 5
TOP_TERMS = 50
TILE_TERMS, TILE_SOURCES = 8192, 32

_SCALE = 1_000_000_000
_GROUP_KEY = ["lang", "source"]
_CELL_KEY = [*_GROUP_KEY, "count", "lang_count"]
_TERM_COUNT_SCHEMA = (
    "lang string, source string, term string, count long, documents long"
)
_MAX_BUFFERED_TERMS = 500_000
# Lowercases A-Z and replaces every non-letter ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b) in ascii_letters else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class TermProfiles:
    """Term statistics for every group, as returned by `profile_sources`.

    ``counts`` has one row per vocabulary ``term`` that occurs in a group, with its ``count`` and
    ``lang_count``. ``groups`` has the group and language totals (``total``, ``lang_total``), the
    language's vocabulary size (``terms``) and its number of ``sources``.
    """

    counts: DataFrame
    groups: DataFrame
    prior_count: int

    def distinctive_terms(self, top: int = TOP_TERMS) -> DataFrame:
        """Return each group's ``top`` most overrepresented terms relative to its language.

        Only terms that occur in the group are considered. ``value`` is the group share minus the
        language share. ``rank`` starts at 1, with ties broken by the UTF-8 order of ``term``.
        """
        excess_share = self._share("count", "total") - self._share(
            "lang_count", "lang_total"
        )
        cells = self.counts.groupBy(*_CELL_KEY).agg(F.count("*").alias("multiplicity"))
        scored_cells = cells.join(self.groups, _GROUP_KEY).select(
            *cells.columns, excess_share.alias("value")
        )
        cells = stage(scored_cells.filter("value > 0"))

        score_window = Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"))
        # Each distinct score has at least one term, so a task needs at most `top` scores per group.
        top_scores = (
            cells.groupBy(*_GROUP_KEY, "value")
            .agg(F.sum("multiplicity").alias("size"))
            .withColumn("level", F.row_number().over(score_window))
            .filter(F.col("level") <= top)
            .withColumn("ahead", F.sum("size").over(score_window) - F.col("size"))
            .filter(F.col("ahead") < top)
        )
        top_cells = stage(
            cells.join(top_scores, [*_GROUP_KEY, "value"]).select(
                *_CELL_KEY, "value", "ahead"
            )
        )
        tiebreak_window = Window.partitionBy(*_GROUP_KEY, "value").orderBy("term")
        return (
            self.counts.join(top_cells, _CELL_KEY)
            .withColumn("place", F.row_number().over(tiebreak_window))
            .filter(F.col("place") <= top)
            .withColumn("rank", (F.col("ahead") + F.col("place")).cast("int"))
            .filter(F.col("rank") <= top)
            .select(*_GROUP_KEY, "term", "value", "rank")
        )

    def source_distances(
        self, tile_terms: int = TILE_TERMS, tile_sources: int = TILE_SOURCES
    ) -> DataFrame:
        """Return the L1 distance from each group to every ``other`` source in its language.

        ``value`` is the sum of absolute share differences over the vocabulary, or 0 if the
        vocabulary is empty. ``rank`` starts at 1 for the most distant source, with ties broken by
        UTF-8 order. Partial sums are computed in tiles of about ``tile_terms`` terms and two
        blocks of ``tile_sources`` sources.
        """
        tiled_groups = self.groups.withColumns(
            {
                "slices": F.greatest(F.ceil(F.col("terms") / tile_terms), F.lit(1)),
                "blocks": F.ceil(F.col("sources") / tile_sources),
            }
        )
        term_slice = F.pmod(F.xxhash64("term"), "slices")
        term_rows = self.counts.join(tiled_groups, _GROUP_KEY).withColumn(
            "slice", term_slice
        )
        # A row with a null term gives each tile the source's default share for unseen terms.
        default_rows = tiled_groups.withColumn("count", F.lit(0)).withColumn(
            "slice", _explode_range("slices")
        )
        block = F.pmod(F.xxhash64("source"), "blocks")
        other_block = F.col("partner")
        tile_rows = (
            term_rows.unionByName(default_rows, allowMissingColumns=True)
            .withColumn("partner", _explode_range("blocks"))
            .select(
                *_GROUP_KEY,
                "term",
                "slice",
                F.least(block, other_block).alias("low"),
                F.greatest(block, other_block).alias("high"),
                F.sign(block - other_block).cast("int").alias("side"),
                self._share("count", "total").alias("share"),
                F.when(F.col("slice") == 0, F.col("terms")).otherwise(0).alias("terms"),
            )
        )
        partial_distances = tile_rows.groupBy(
            "lang", "slice", "low", "high"
        ).applyInArrow(
            _tile_distances, "lang string, source string, other string, value long"
        )
        rank_window = Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "other")
        distances = partial_distances.groupBy(*_GROUP_KEY, "other").agg(
            F.sum("value").alias("value")
        )
        return distances.withColumn("rank", F.row_number().over(rank_window))

    def _share(self, count_col: str, total_col: str) -> Column:
        """Compute the smoothed share using decimals, as a count times 10**9 can overflow a long."""
        numerator = (F.col(count_col) + self.prior_count).cast("decimal(20,0)") * _SCALE
        denominator = F.greatest(
            F.col(total_col) + self.prior_count * F.col("terms"), F.lit(1)
        )
        return 1 + F.call_function("div", numerator, denominator)


def profile_sources(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    prior_count: int = PRIOR_COUNT,
) -> TermProfiles:
    """Count the terms in the full ``text`` of each document, grouped by ``lang`` and ``source``.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z is lowercased. A language's
    vocabulary contains the terms that occur in at least ``min_documents`` of its rows. Given V
    vocabulary terms with N occurrences in total, a term's share is
    ``1 + 10**9 * (count + prior) // (N + prior * V)``.

    A null text, language or source is treated as "". Groups without terms are retained. Rows are
    not deduplicated, other columns are ignored, and an empty table produces no groups.
    """
    rows = documents.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in _GROUP_KEY
        ),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    raw_counts = rows.mapInArrow(_count_terms, _TERM_COUNT_SCHEMA).groupBy(
        *_GROUP_KEY, "term"
    )
    raw_counts = stage(
        raw_counts.agg(*(F.sum(name).alias(name) for name in ("count", "documents")))
    )
    vocabulary = stage(
        raw_counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    counts = stage(raw_counts.drop("documents").join(vocabulary, ["lang", "term"]))

    all_group_counts = rows.select(*_GROUP_KEY, F.lit(0).alias("count")).union(
        counts.select(*_GROUP_KEY, "count")
    )
    group_totals = all_group_counts.groupBy(*_GROUP_KEY).agg(
        F.sum("count").alias("total")
    )
    lang_totals = group_totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("sources")
    )
    vocab_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = join_grouped(
        group_totals, lang_totals.join(vocab_sizes, "lang", "left").fillna(0), "lang"
    )
    return TermProfiles(counts, stage(groups), prior_count)


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per group and term, flushing whenever the buffer exceeds its limit."""
    term_counts = defaultdict(Counter)
    doc_counts = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while term_counts:
            group, terms = term_counts.popitem()
            key_arrays = (pa.repeat(key_value, len(terms)) for key_value in group)
            count_values = terms.values(), map(doc_counts.pop(group).get, terms)
            count_arrays = (
                np.fromiter(values, np.int64, len(terms)) for values in count_values
            )
            columns = [
                *key_arrays,
                pa.array(list(terms), pa.binary()).view(pa.string()),
                *count_arrays,
            ]
            yield pa.record_batch(columns, [*_GROUP_KEY, "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            terms = text.translate(_NORMALIZATION_TABLE).split()
            term_counts[lang, source].update(terms)
            doc_counts[lang, source].update(set(terms))
        if sum(map(len, term_counts.values())) > _MAX_BUFFERED_TERMS:
            yield from flush()
    yield from flush()
    release_freed_memory()


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances between its sources.

    For a given pair, most terms occur in neither source and each contributes the same amount. The
    first slice adds this baseline for the entire vocabulary, and every slice then corrects it for
    the terms in that slice.
    """
    sources = tile.filter(tile["term"].is_null())
    term_rows = tile.drop_null().combine_chunks()
    source_names = sources["source"]
    sides = sources["side"].to_numpy()
    default_shares = sources["share"].to_numpy()
    terms = pc.unique(term_rows["term"])
    shares = np.repeat(default_shares[:, None], len(terms), axis=1)
    indices = pc.index_in(term_rows["source"], source_names), pc.index_in(
        term_rows["term"], terms
    )
    shares[tuple(index.to_numpy() for index in indices)] = term_rows["share"].to_numpy()

    distances = np.stack(
        [np.abs(shares - source_shares).sum(axis=1) for source_shares in shares]
    )
    baseline_weight = sources["terms"][0].as_py() - len(terms)
    distances += baseline_weight * np.abs(default_shares[:, None] - default_shares)
    # In a single-block tile every side is 0. In a two-block tile, keep only cross-block pairs.
    source_idx, other_idx = np.nonzero(
        (sides[:, None] == -sides) & ~np.eye(len(sides), dtype=bool)
    )
    return pa.table(
        {
            "lang": sources["lang"].take(source_idx),
            "source": source_names.take(source_idx),
            "other": source_names.take(other_idx),
            "value": distances[source_idx, other_idx],
        }
    )
