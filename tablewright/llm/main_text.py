"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate how often each kind of token is main text, and to weight element
features (tags, roles and class words). A word scores higher the less often its kind occurs outside
the main text; a tag is penalised more the less often its kind occurs inside. Both are scaled by the
probability that their element is main text. A single linear scan finds the highest-scoring span.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_rows
from tablewright.llm.page_signs import FeatureWeights
from tablewright.llm.page_tokens import Token, extract_labelled_features, tokenize_page
from tablewright.llm.staging import stage

MAX_TRAINING_PAGES = 10_000
MAX_FEATURES = 100_000

# Prior probability that a token is main text, by zone.
_PRIORS = {"in": 0.95, "loose": 0.95, "below": 0.9, "beside": 0.05}
_LINK_PRIOR = 0.2
_PRIOR_TOKENS = 20
_ARTICLE_MARKER_PATTERN = r"(?i)<article|<main|articleBody|role\W+main"


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model, based on counts inside and outside the main text per zone and kind."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    signs: FeatureWeights = field(default_factory=FeatureWeights)

    def weight(self, zone: str, kind: str) -> float:
        """Return the score of one token: positive for a word, negative for a tag."""
        prior = _PRIORS[zone]
        if kind.startswith("link") and zone != "in":
            prior = min(prior, _LINK_PRIOR)
        inside, outside = self.counts.get((zone, kind), (0, 0))
        probability = (inside + _PRIOR_TOKENS * prior) / (
            inside + outside + _PRIOR_TOKENS
        )
        return (
            -math.log(1 - probability)
            if kind.endswith("word")
            else math.log(probability)
        )

    def extract(self, html: Column) -> Column:
        """Extract the main text from a column of HTML pages of any length or nesting depth.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined with newlines; ``<br>`` ends a block. Scripts, styles and hidden elements are
        dropped, as is anything in the best span that is more likely than not to be boilerplate,
        such as an advert. Malformed markup is parsed on a best-effort basis. Null pages and pages
        without words return "".
        """

        @F.arrow_udf("string")
        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(page.as_py()) for page in pages], pa.string()
            )

        return extract_batch(F.coalesce(html, F.lit("")))

    def main_text(self, html: str) -> str:
        """Extract the main text from a single page. See `extract`."""
        tokens = tokenize_page(html, self.signs)
        scores = (
            self.weight(token.zone, token.kind) * _expected_token_size(token)
            for token in tokens
        )
        best_span = tokens[find_max_sum_span(scores)]
        fragments = (
            token.text for token in best_span if token.chance >= 0.5 or not token.words
        )
        blocks = "".join(fragments).split("\n")
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def fit_token_weights(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TokenWeights:
    """Fit weights on up to ``max_pages`` pages with labelled ``html``, sampled by hash.

    A page is labelled if its author or an annotator wrapped its main text in ``<article>``,
    ``<main>`` or an element with ``itemprop="articleBody"``. This marker is the label and is not
    scored. Weights for the `MAX_FEATURES` most frequent features are fitted first, then used to fit
    the token weights. Duplicate pages count once and nulls are ignored. If there are no labelled
    pages, as with empty input, the weights fall back to the priors.
    """
    labelled = pages.filter(F.col("html").rlike(_ARTICLE_MARKER_PATTERN)).select(
        F.xxhash64("html").alias("hash"), "html"
    )
    sampled_hashes = labelled.select("hash").distinct().orderBy("hash").limit(max_pages)
    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    sample = (
        labelled.join(F.broadcast(sampled_hashes), "hash").select("html").distinct()
    )
    sample = stage(sample.repartition(num_partitions))

    feature_counts = map_rows(
        sample, _count_features, "sign string, inside double, outside double"
    )
    totals = feature_counts.groupBy("sign").agg(
        *(F.sum(name).alias(name) for name in ("inside", "outside"))
    )
    top_features = totals.orderBy(
        F.desc(F.col("inside") + F.col("outside")), "sign"
    ).take(MAX_FEATURES)
    feature_weights = FeatureWeights(
        {feature: tuple(counts) for feature, *counts in top_features}
    )

    schema = "zone string, kind string, inside double, outside double"
    token_counts = map_rows(
        sample, lambda rows: _count_tokens(rows, feature_weights), schema
    )
    totals = token_counts.groupBy("zone", "kind").sum("inside", "outside").collect()
    return TokenWeights(
        {(zone, kind): tuple(counts) for zone, kind, *counts in totals}, feature_weights
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column computed by `TokenWeights.extract`.

    All rows, including duplicates, and all other columns are preserved, except that an existing
    ``text`` column is overwritten. Empty input returns no rows.
    """
    return pages.withColumn("text", weights.extract(F.col("html"))).drop("html")


def find_max_sum_span(scores: Iterable[float]) -> slice:
    """Return the first contiguous span with the maximum sum, or an empty one if none is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _count_features(pages: Iterator[tuple]) -> Iterator[tuple]:
    for (html,) in pages:
        yield from (
            (feature, label, 1 - label)
            for feature, label in extract_labelled_features(html)
        )


def _count_tokens(
    pages: Iterator[tuple], feature_weights: FeatureWeights
) -> Iterator[tuple]:
    counts = Counter()
    for (html,) in pages:
        tokens = tokenize_page(html, feature_weights)
        if any(token.in_article for token in tokens):
            for token in tokens:
                counts[
                    token.zone, token.kind, token.in_article
                ] += _expected_token_size(token)
    for (zone, kind, is_inside), count in counts.items():
        yield (zone, kind, count, 0) if is_inside else (zone, kind, 0, count)


def _expected_token_size(token: Token) -> float:
    return token.chance * (1 if token.words is None else token.words)
