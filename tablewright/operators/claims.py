"""Resolve key conflicts in batch order, where each batch acquires all of its keys or none."""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import join_grouped
from tablewright.operators.components import connected_components
from tablewright.scratch import materialize, materialize_counted

CLAIMS_PER_TASK = 1_000_000

# Sentinel batch ID that owns the keys that already exist.
_MIN_BATCH_ID = -(2**63)
# Claim statuses. A batch's status is the maximum over its claims.
_GRANTED, _UNDECIDED, _REFUSED = range(3)


def find_rejected_batches(
    claims: DataFrame,
    batch: str,
    key: Sequence[str],
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Return batches that claim a key in ``existing_keys`` or held by an earlier accepted batch.

    ``claims`` has one row per integer batch ID and key. Batches are evaluated in ascending order,
    and a rejected batch does not block others.

    A batch with the earliest claim on all of its keys is always accepted, and every batch that
    conflicts with it is rejected. The remaining conflicts are chains in which each batch depends on
    an earlier one. These form independent connected components, which are resolved in parallel.
    """
    serialized_key = F.to_json(F.struct(*key)).alias("key")
    all_claims = claims.select(
        F.col(batch).cast("bigint").alias("batch"), serialized_key
    )
    if existing_keys is not None:
        all_claims = all_claims.union(
            existing_keys.select(F.lit(_MIN_BATCH_ID), serialized_key)
        )
    conflicts, count = _find_conflicting_claims(all_claims)
    if not count:
        return claims.select(batch).limit(0)
    blocked_claims = conflicts.filter("batch != first")
    blocked_batches = blocked_claims.select(F.col("batch").alias("first")).distinct()
    rejected = join_grouped(blocked_claims, blocked_batches, "first", "left_anti")
    rejected = materialize(rejected.select("batch").distinct())
    return rejected.union(
        _resolve_conflict_chains(conflicts.join(rejected, "batch", "left_anti"))
    ).toDF(batch)


def _find_conflicting_claims(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return claims on keys shared by several batches, with the ``first`` batch, and a count."""
    batch_ranges = claims.groupBy("key").agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")
    )
    conflicting_keys = batch_ranges.filter("first != last").drop("last")
    return materialize_counted(
        join_grouped(claims.drop("first"), conflicting_keys, "key")
    )


def _resolve_conflict_chains(claims: DataFrame) -> DataFrame:
    """Return the rejected batches, resolving claims in sorted partitions of bounded size.

    A component of conflicting batches within one partition is resolved in a single pass. A larger
    one is split, and batches that depend on an earlier partition are deferred to the next pass.
    """
    claims, count = _find_conflicting_claims(claims)
    rejected = claims.select("batch").limit(0)
    if count:
        components = connected_components(claims.select("batch", "first")).toDF(
            "batch", "root"
        )
        claims_with_root = claims.join(components, "batch", "left")
        claims = claims_with_root.withColumn("root", F.coalesce("root", "batch"))
    while count:
        claims_with_count = join_grouped(
            claims, claims.groupBy("batch").count(), "batch"
        )
        partitioned_claims = claims_with_count.repartitionByRange(
            math.ceil(count / CLAIMS_PER_TASK), "root", "batch", "key"
        )
        partial_statuses = _resolve_claims_in_order(
            partitioned_claims.sortWithinPartitions("root", "batch")
        )
        batch_statuses = materialize(
            partial_statuses.groupBy("batch").agg(F.max("verdict").alias("verdict"))
        )
        status = F.col("verdict")
        granted_claims = claims.join(
            batch_statuses.filter(status == _GRANTED), "batch", "left_semi"
        )
        pending_claims = claims.join(
            batch_statuses.filter(status == _UNDECIDED), "batch", "left_semi"
        )
        conflicting_batches = (
            pending_claims.join(granted_claims.select("key"), "key", "left_semi")
            .select("batch")
            .distinct()
        )
        newly_rejected = (
            batch_statuses.filter(status == _REFUSED)
            .select("batch")
            .union(conflicting_batches)
        )
        rejected = materialize(rejected.union(newly_rejected))
        claims, count = _find_conflicting_claims(
            pending_claims.join(rejected, "batch", "left_anti")
        )
    return rejected


def _resolve_claims_in_order(sorted_claims: DataFrame) -> DataFrame:
    """Return a status (``verdict``) for each ``batch`` within each partition."""

    def resolve_partition(record_batches):
        rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        # key_statuses holds the status that a later claim on each key would receive.
        key_statuses, batch_statuses = {}, {}
        for (batch, claim_count), claims in groupby(rows, itemgetter(0, 1)):
            claim_statuses = {
                key: key_statuses.get(
                    key, _GRANTED if first_batch == batch else _UNDECIDED
                )
                for *_, key, first_batch in claims
            }
            status = batch_statuses[batch] = max(claim_statuses.values())
            if status != _REFUSED:
                is_accepted = status == _GRANTED and len(claim_statuses) == claim_count
                claim_statuses = dict.fromkeys(
                    claim_statuses, _REFUSED if is_accepted else _UNDECIDED
                )
            key_statuses |= claim_statuses
        if batch_statuses:
            yield pa.record_batch(
                {
                    "batch": list(batch_statuses),
                    "verdict": list(batch_statuses.values()),
                }
            )

    input_df = sorted_claims.select("batch", "count", "key", "first")
    return input_df.mapInArrow(resolve_partition, "batch long, verdict long")
