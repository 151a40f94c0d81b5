"""Exact top-k search by inner product with a three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into m slices. For a query, each slice of each candidate batch forms a
local list of partial scores, and a candidate's score is the sum of its m partial scores.

1. Each list nominates the top entries among its highest-norm vectors. The k-th best nominee score
   is the cutoff, a lower bound on the final top-k scores.
2. The cutoff is broadcast. A candidate can only reach it with a large enough norm and a partial
   score of at least cutoff / m, so the lists report only those partial scores, for at most k
   candidates per batch. Unreported partial scores are lower, which gives an upper bound on the score.
3. Exact scores are computed for candidates whose upper bound reaches the k-th best known score.

Queries are processed in blocks of bounded size. The first two phases scan the candidates locally
within each partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import stage, stage_with_metrics
from tablewright.operators.balance import repartition_for_parallelism
from tablewright.operators.keys import add_row_numbers

SLICES = 2
QUERY_BLOCK_BYTES = 32 << 20

_SCORE_SCHEMA = "query long, vec_id long, score long"
_SCORE_BATCH_SIZE = 1_000_000
_MAX_EXACT_DOUBLE_INT = 2.0**53
_LEAST_SCORE = -(2**63)
_GREATEST_SCORE = 2**63 - 1
_SHORTLIST_RATIO = 4
_ROUNDING_MARGIN = 1 + 1e-9


def quantize(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)``. Return null if any element is null, non-finite or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = SLICES,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. A query never matches its own id,
    and ties go to the smaller id. If fewer than ``k`` candidates exist, all of them are returned.

    Rows with a null id, vector or element are dropped. Duplicate ids are resolved by keeping the
    lexicographically smallest vector. Short vectors are zero-padded, so an empty one scores 0.
    Scores are exact; one that overflows a long fails the job. Other columns are ignored, and empty
    input produces no rows.
    """
    candidates, _, candidate_width = _prepare_vectors(candidates)
    queries, num_queries, query_width = _prepare_vectors(queries)
    width = max(candidate_width, query_width, slices)
    numbered = add_row_numbers(queries, ["vec_id"], "number")
    block_size = max(query_block_bytes // (8 * width), 1)

    results = []
    for start in range(0, max(num_queries, 1), block_size):
        block = numbered.filter(
            F.col("number").between(start + 1, start + block_size)
        ).toArrow()
        vectors = _to_matrix(block["vector"].combine_chunks(), width)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), vectors)
        )
        results.append(
            _search_block(
                _Block(broadcast_queries, k, slices),
                repartition_for_parallelism(candidates),
            )
        )
        broadcast_queries.destroy()
    return reduce(DataFrame.union, results)


def _search_block(block: "_Block", candidates: DataFrame) -> DataFrame:
    spark, k = candidates.sparkSession, block.k
    query_ids = block.queries.value[0]
    nominated = stage(
        _top_k_per_query(candidates.mapInArrow(block.nominate, _SCORE_SCHEMA), k)
    )

    # A query with fewer than k nominees has scored every candidate, so it keeps the maximum cutoff.
    cutoffs = np.full(len(query_ids), _GREATEST_SCORE)
    kth_best = nominated.filter(F.col("rank") == k).toArrow()
    cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
    broadcast_cutoffs = spark.sparkContext.broadcast(cutoffs)
    upper_bounds = stage(
        candidates.mapInArrow(
            lambda batches: block.report(batches, broadcast_cutoffs.value),
            f"{_SCORE_SCHEMA}, is_exact boolean",
        )
    )
    broadcast_cutoffs.destroy()

    exact_scores = upper_bounds.filter("is_exact").drop("is_exact")
    current_top_k = stage(
        _top_k_per_query(nominated.drop("rank").union(exact_scores).distinct(), k)
    )
    refined_cutoffs = current_top_k.filter(F.col("rank") == k).select(
        "query", F.col("score").alias("cutoff")
    )
    unresolved = (
        upper_bounds.join(F.broadcast(refined_cutoffs), "query")
        .filter("not is_exact and score >= cutoff")
        .groupBy("vec_id")
        .agg(F.collect_list("query").alias("queries"))
    )
    resolved = _top_k_per_query(
        unresolved.join(candidates, "vec_id").mapInArrow(block.resolve, _SCORE_SCHEMA),
        k,
    )
    top_k = _top_k_per_query(current_top_k.union(resolved).drop("rank").distinct(), k)
    query_id_lookup = spark.createDataFrame(
        pa.table({"query": np.arange(len(query_ids)), "query_id": query_ids})
    )
    return stage(
        top_k.join(F.broadcast(query_id_lookup), "query").select(
            "query_id", "rank", "vec_id", "score"
        )
    )


@dataclass(frozen=True)
class _Block:
    """Executor-side logic of the three phases. ``query`` is a row index in the broadcast block."""

    queries: Broadcast
    k: int
    slices: int

    def nominate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield full scores for the top entries of each local list.

        Partial scores may be negative, so only full scores give a valid cutoff.
        """

        def shortlist_size(queries: np.ndarray, norms: np.ndarray) -> int:
            return max(len(norms) // _SHORTLIST_RATIO, self.k + 1)

        for queries, ids, partials, is_eligible in self._lists(batches, shortlist_size):
            depth = min(self.k + 1, len(ids))
            is_top = np.zeros_like(is_eligible)
            for partial in partials:
                np.put_along_axis(
                    is_top, np.argpartition(partial, -depth)[:, -depth:], True, 1
                )
            rows, columns = np.nonzero(is_top & is_eligible)
            yield _build_score_batch(
                queries[rows], ids[columns], partials[:, rows, columns].sum(axis=0)
            )

    def report(
        self, batches: Iterator[pa.RecordBatch], cutoffs: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield score upper bounds for candidates with a partial score that meets the threshold."""
        query_norms = _norms(self.queries.value[1]) * _ROUNDING_MARGIN

        def count_viable_candidates(queries: np.ndarray, norms: np.ndarray) -> int:
            required_norms = cutoffs[queries] / np.maximum(query_norms[queries], 1)
            return np.count_nonzero(norms >= required_norms.min())

        for queries, ids, partials, is_eligible in self._lists(
            batches, count_viable_candidates
        ):
            scores = partials.sum(axis=0)
            meets_cutoff = (scores >= cutoffs[queries, None]) & is_eligible
            # Duplicate vectors all pass the cutoff together, but at most k per batch can rank.
            for row in np.flatnonzero(meets_cutoff.sum(axis=1) > self.k):
                matches = np.flatnonzero(meets_cutoff[row])
                order = np.lexsort(
                    (ids[matches], ~scores[row, matches].astype(np.int64))
                )
                meets_cutoff[row, matches[order[self.k :]]] = False
            rows, columns = np.nonzero(meets_cutoff)
            entries = partials[:, rows, columns]
            thresholds = cutoffs[queries[rows]] // self.slices
            meets_threshold = entries >= thresholds
            upper_bounds = np.where(meets_threshold, entries, thresholds - 1).sum(
                axis=0
            )
            is_exact = meets_threshold.all(axis=0) & (upper_bounds <= _GREATEST_SCORE)
            batch = _build_score_batch(
                queries[rows], ids[columns], np.minimum(upper_bounds, _GREATEST_SCORE)
            )
            yield batch.append_column("is_exact", pa.array(is_exact))

    def resolve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each candidate's exact score for every query in its ``queries`` column."""
        _, query_vectors = self.queries.value
        width = query_vectors.shape[1]
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"], width)
            candidate_rows = np.repeat(
                np.arange(len(batch)), batch["queries"].value_lengths()
            )
            pairs = np.stack([batch["queries"].flatten().to_numpy(), candidate_rows])
            num_chunks = len(candidate_rows) * width // _SCORE_BATCH_SIZE + 1
            for queries, rows in np.array_split(pairs, num_chunks, axis=1):
                partials = self._partials(
                    np.vecdot, query_vectors[queries], vectors[rows]
                )
                yield _build_score_batch(queries, ids[rows], partials.sum(axis=0))

    def _lists(
        self,
        batches: Iterator[pa.RecordBatch],
        depth: Callable[[np.ndarray, np.ndarray], int],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, candidate ids, partial scores and a mask excluding self-matches.

        ``depth`` takes the query indices and a batch's norms, and returns how many of the
        highest-norm candidates to score.
        """
        query_ids, query_vectors = self.queries.value
        for batch in filter(len, batches):
            vectors = _to_matrix(batch["vector"], query_vectors.shape[1])
            norms = _norms(vectors)
            chunk_size = max(_SCORE_BATCH_SIZE // len(batch), 1)
            norm_order = np.argsort(-norms)
            ids = batch["vec_id"].to_numpy()[norm_order]
            vectors = vectors[norm_order]
            for start in range(0, len(query_ids), chunk_size):
                queries = np.arange(start, min(start + chunk_size, len(query_ids)))
                if count := depth(queries, norms):
                    partials = self._partials(
                        np.inner, query_vectors[queries], vectors[:count]
                    )
                    yield queries, ids[:count], partials, query_ids[
                        queries, None
                    ] != ids[:count]

    def _partials(
        self, product_fn: Callable, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products per slice, in the fastest dtype that can hold their sum."""
        score_bound = (
            _norms(left).max(initial=0)
            * _norms(right).max(initial=0)
            * _ROUNDING_MARGIN
        )
        result_dtype = (
            np.int64 if score_bound * self.slices < _GREATEST_SCORE else object
        )
        compute_dtype = float if score_bound < _MAX_EXACT_DOUBLE_INT else result_dtype
        sliced = (
            np.array_split(matrix.astype(compute_dtype), self.slices, 1)
            for matrix in (left, right)
        )
        return np.stack(list(map(product_fn, *sliced))).astype(result_dtype)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _build_score_batch(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    if (
        not _LEAST_SCORE
        <= scores.min(initial=0)
        <= scores.max(initial=0)
        <= _GREATEST_SCORE
    ):
        raise OverflowError("An inner product is beyond the range of a long")
    return pa.record_batch(
        {"query": queries, "vec_id": ids, "score": scores.astype(np.int64)}
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Rank the scores and keep the top ``k`` per query.

    Spark also applies the limit before the shuffle, so a task emits at most k rows per query.
    """
    window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the null-free vectors deduplicated by id, their count and their maximum dimension."""
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vector = F.when(F.forall("vector", lambda x: x.isNotNull()), F.col("vector"))
    vectors, metrics = stage_with_metrics(
        typed.groupBy("vec_id").agg(F.min(valid_vector).alias("vector")).dropna(),
        count=F.count("*"),
        width=F.max(F.size("vector")),
    )
    return vectors, metrics["count"], metrics["width"] or 0
