"""Language identification with support for multilingual documents (based on Lui et al., 2014).

Each language is modelled as a distribution over hashed character n-grams. A text is split into
short spans, each assumed to be in a single language drawn from a per-document mixture. The mixture
weights are fitted by expectation-maximisation (EM), and a language is selected only if it improves
the log likelihood by more than a penalty.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import release_freed_memory
from tablewright.llm.corpus import DOCUMENT_KEY, document_key, to_keyed_rows
from tablewright.llm.staging import frugal_settings, stage

UNDETERMINED = "und"
LANGUAGE_PENALTY = 10.0
MIN_CONFIDENCE = 0.5

_NGRAM_ORDERS = 4
_BUCKET_BITS = 18
_MAX_DENSE_LANGUAGES = 32
_MAX_BUFFERED_LANGUAGES = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BACKGROUND_WEIGHT = 0.02
_SPAN_LETTERS = 32
_CHUNK_CHARACTERS = 32_768
_LIKELIHOOD_TOLERANCE = 0.01
_SPACE = ord(" ")
_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "confidence": pa.float64(),
        "mixture": pa.list_(_SHARE_TYPE),
    }
)
_RESULT_SCHEMA = "lang string, score double, confidence double, mixture array<struct<lang string, share double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse per-language distributions over n-gram hash buckets.

    ``shares`` stores each language's observed buckets and their probabilities, at 8 bytes per
    bucket. ``background`` stores the probability of every bucket across all languages.
    """

    languages: list[str]
    shares: list[tuple[np.ndarray, np.ndarray]]
    background: np.ndarray

    def identify(self, text: Column, penalty: float = LANGUAGE_PENALTY) -> Column:
        """Identify the languages of the full text, of any length, and return a struct column.

        ``mixture`` lists the selected languages with their weights, and ``lang`` is the dominant
        one, with ties broken by name. ``score`` is the expected fraction of the text in the
        dominant language, and ``confidence`` is the expected fraction in any selected language.
        ``penalty`` is the log-likelihood gain required to add a language, on top of the
        information criterion (BIC) penalty.

        If the text is null or has no letters, or the model has no languages, the result is
        `UNDETERMINED` with zero ``score`` and ``confidence`` and an empty mixture.
        """

        @F.arrow_udf(_RESULT_SCHEMA)
        def identify_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                predictions = [self._identify(text.as_py(), penalty) for text in texts]
                yield pa.array(predictions, _RESULT_TYPE)
            release_freed_memory()

        return identify_all(F.coalesce(text, F.lit("")))

    def _identify(self, text: str, penalty: float) -> tuple:
        chunk_log_probs = [
            self._stretch_likelihoods(buckets) for buckets in _ngram_buckets(text)
        ]
        if not chunk_log_probs or not self.languages:
            return UNDETERMINED, 0.0, 0.0, []
        log_probs = np.concatenate(chunk_log_probs, dtype=float)
        scaled_likelihoods = np.exp(
            log_probs - log_probs[:, :-1].max(axis=1, keepdims=True)
        )
        likelihoods = scaled_likelihoods[:, :-1]
        unknown_likelihoods = scaled_likelihoods[:, -1]
        weights = select_mixture(likelihoods, penalty + math.log(len(log_probs)) / 2)

        # Add pseudo-counts to avoid overconfidence on short texts: one span in an unknown
        # language and one spread evenly across the known languages.
        prior = weights * len(log_probs) + 1 / len(weights)
        posterior = (
            prior
            * (1 / (likelihoods @ prior + unknown_likelihoods) @ likelihoods)
            / len(log_probs)
        )
        ranked = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
        mixture = [(self.languages[index], weights[index]) for index in ranked]
        score = min(posterior[ranked[0]], 1)
        confidence = min(posterior[ranked].sum(), 1)
        return mixture[0][0], score, confidence, mixture

    def _stretch_likelihoods(self, buckets: np.ndarray) -> np.ndarray:
        """Return a span-by-language log-likelihood matrix, plus a final unknown-language column."""
        if len(self.languages) <= _MAX_DENSE_LANGUAGES:
            tables = [self._whole_table]
        else:
            unique_buckets, buckets = np.unique(buckets, return_inverse=True)
            tables = (
                column[:, None] for column in self._log_probabilities(unique_buckets)
            )
        starts = np.arange(0, buckets.shape[1], _SPAN_LETTERS)
        char_log_probs = (table.take(buckets, axis=0).sum(axis=0) for table in tables)
        # N-grams that start at the same character overlap, so average them instead of summing.
        return (
            np.hstack(
                [np.add.reduceat(log_probs, starts) for log_probs in char_log_probs]
            )
            / _NGRAM_ORDERS
        )

    @cached_property
    def _whole_table(self) -> np.ndarray:
        all_buckets = np.arange(2**_BUCKET_BITS, dtype=np.uint32)
        return np.stack(list(self._log_probabilities(all_buckets)), axis=1)

    def _log_probabilities(self, buckets: np.ndarray) -> Iterator[np.ndarray]:
        # Smooth with the shared background so that an n-gram unseen in training favours no language.
        smoothing = _BACKGROUND_WEIGHT * self.background[buckets]
        for seen_buckets, seen_probs in self.shares:
            indices = np.searchsorted(seen_buckets[:-1], buckets)
            probs = np.where(seen_buckets[indices] == buckets, seen_probs[indices], 0)
            yield np.log((1 - _BACKGROUND_WEIGHT) * probs + smoothing)
        yield np.full_like(smoothing, -math.log(2**_BUCKET_BITS))


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams in ``text`` for each ``lang``.

    Rows with a null in either column are dropped, rows are not deduplicated, and other columns are
    ignored. Only the counts per language and bucket are collected to the driver, so each language
    adds at most 2 MB to the model, and far less if it has little text. An empty table produces a
    model with no languages.
    """
    labelled = examples.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    with frugal_settings(examples.sparkSession):
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    totals = totals.sort_by([("lang", "ascending"), ("bucket", "ascending")])

    lang_sizes = pc.value_counts(totals["lang"]).to_pylist()
    shares = []
    background = np.full(2**_BUCKET_BITS, 2.0**-_BUCKET_BITS, np.float32)
    for entry in lang_sizes:
        lang_totals = totals[: entry["counts"]]
        totals = totals[entry["counts"] :]
        seen_buckets = lang_totals["bucket"].to_numpy()
        counts = lang_totals["count"].to_numpy()
        shares.append(
            (seen_buckets.astype(np.uint32), (counts / counts.sum()).astype(np.float32))
        )
        background[seen_buckets] += shares[-1][1]
    return LanguageModel(
        [entry["values"] for entry in lang_sizes],
        shares,
        background / (len(lang_sizes) + 1),
    )


def filter_by_language_confidence(
    documents: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rows whose language confidence exceeds ``min_confidence``, unchanged.

    Null texts and texts without letters are dropped. If the model has no languages, all other rows
    are kept. Texts are scored eagerly in small batches, and only the keys of rejected documents
    are staged.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    # With lazy evaluation, the caller's action would send texts to Python in batches of up to
    # 64 MB, and the executor and its workers would retain that memory through all later jobs.
    is_identified = model.identify(F.col("text"))["confidence"] > min_confidence
    rejected_keys = stage(
        documents.filter(~is_identified).select(*document_key()).distinct()
    )
    return (
        to_keyed_rows(documents)
        .join(rejected_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def select_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
    """Greedily select languages by penalised likelihood and return their mixture weights.

    ``likelihoods`` has one row per span and one column per language. Languages are tried in
    descending order of their weight in the full mixture, whose likelihood is an upper bound for
    any subset. Unselected languages get weight 0.
    """
    full_weights, upper_bound = fit_mixture(likelihoods)
    top_language, *candidates = np.argsort(-full_weights, kind="stable")
    selected = [top_language]
    weights = 1.0
    best_log_likelihood = np.log(likelihoods[:, top_language]).sum()
    for language in candidates:
        if best_log_likelihood + penalty >= upper_bound:
            break
        candidate_weights, log_likelihood = fit_mixture(
            likelihoods[:, [*selected, language]]
        )
        if log_likelihood > best_log_likelihood + penalty:
            selected = [*selected, language]
            weights = candidate_weights
            best_log_likelihood = log_likelihood
    mixture_weights = np.zeros_like(full_weights)
    mixture_weights[selected] = weights
    return mixture_weights


def fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a mixture weight for each column by EM. Return the weights and their log likelihood."""
    num_spans, num_languages = likelihoods.shape
    weights = np.full(num_languages, 1 / num_languages)
    prev_log_likelihood = -math.inf
    while True:
        marginals = likelihoods @ weights
        log_likelihood = np.log(marginals).sum()
        if log_likelihood - prev_log_likelihood < _LIKELIHOOD_TOLERANCE:
            return weights, log_likelihood
        weights = weights * (1 / marginals @ likelihoods) / num_spans
        prev_log_likelihood = log_likelihood


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language and bucket, buffering a few languages across batches."""

    def to_record_batch(language: pa.Scalar, counts: np.ndarray) -> pa.RecordBatch:
        seen_buckets = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
                "count": counts[seen_buckets],
            }
        )

    buffered_counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = buffered_counts[language]
            for text in batch["text"].filter(pc.equal(batch["lang"], language)):
                for buckets in _ngram_buckets(text.as_py()):
                    np.add.at(counts, buckets.ravel(), 1)
            if len(buffered_counts) > _MAX_BUFFERED_LANGUAGES:
                yield to_record_batch(*buffered_counts.popitem())
    while buffered_counts:
        yield to_record_batch(*buffered_counts.popitem())
    release_freed_memory()


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets for each text chunk: one row per order, one column per character.

    Letters are lowercased, and each run of non-letters is collapsed into a single space.
    """
    for start in range(0, len(text), _CHUNK_CHARACTERS):
        chunk = f" {text[start : start + _CHUNK_CHARACTERS].lower()}"
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        keep_mask = is_letter.copy()
        keep_mask[:-1] |= is_letter[1:]
        if size := np.count_nonzero(keep_mask):
            chars = np.full(size + _NGRAM_ORDERS - 1, _SPACE, np.uint32)
            chars[:size] = np.where(is_letter, code_points, _SPACE)[keep_mask]
            hashes = np.empty((_NGRAM_ORDERS, size), np.uint32)
            prefix_hashes = 0
            for order, row in enumerate(hashes):
                row[:] = prefix_hashes = (
                    chars[order : order + size] ^ prefix_hashes
                ) * _HASH_MULTIPLIER
            yield hashes >> (32 - _BUCKET_BITS)
