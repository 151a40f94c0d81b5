"""Near-duplicate detection with SimHash fingerprints and covering LSH (Pagh, 2016).

Standard bit-sampling LSH has occasional false negatives. A covering family of masks has none: for
any ``radius`` differing bits, some mask excludes them all and puts the pair in the same bucket.
"""

import random
from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tablewright.functions.literals import array_literal
from tablewright.llm.corpus import DOCUMENT_KEY, document_key, to_keyed_rows
from tablewright.llm.staging import stage, stage_with_metrics
from tablewright.operators.balance import repartition_for_parallelism
from tablewright.operators.combine import join_grouped
from tablewright.operators.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
HOT_BUCKET_THRESHOLD = 16_384

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's minimum id.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. There is
    one output row per input row, including duplicates, and other columns are ignored. Texts are
    never truncated. Null and blank texts have fingerprint 0, so they form one group. Null ids are
    ignored when taking the minimum, so ``component_id`` is null only if all ids in the group are
    null. Empty input returns no rows.
    """
    members = _assign_duplicate_groups(documents, shingle_words, radius)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("rows")
    )
    # Singletons fall back to their own id, so Spark has no table of all documents to broadcast.
    return join_grouped(members, groups.filter("rows > 1"), "group", "left").select(
        "doc_id", "fingerprint", F.coalesce("name", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the minimum id is kept, with null ids sorted last. Exact duplicate rows are reduced
    to one. Texts are joined only to the keys that have rows to drop, which avoids shuffling them
    as long as there are few such keys.

    After line deduplication, a near duplicate no longer resembles the document it was copied from.
    To handle this, pass the original ``doc_id`` and ``text`` as ``uncut``: a document then also
    matches on the fingerprint of any original text that has the same id and contains all its lines.
    """
    members = _assign_duplicate_groups(documents, shingle_words, radius, uncut)
    key = F.struct(*DOCUMENT_KEY)
    groups = members.groupBy("group").agg(
        F.min(key).alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys, metrics = stage_with_metrics(
        join_grouped(members, groups.filter("rows > 1"), "group")
        .groupBy(
            *DOCUMENT_KEY,
            F.when(key == F.col("first"), F.col("group")).alias("stands_for"),
        )
        .count()
        .filter("stands_for is null or count > 1"),
        repeated=F.count("stands_for"),
    )
    rows = to_keyed_rows(documents)
    deduped = rows.join(duplicate_keys, DOCUMENT_KEY, "left_anti").select("row")
    if metrics["repeated"]:
        # Group by a column other than the join key so Spark can split a skewed key across tasks.
        copies = rows.join(
            duplicate_keys.dropna(subset="stands_for"), DOCUMENT_KEY
        ).groupBy("stands_for")
        deduped = deduped.union(
            copies.agg(F.any_value("row").alias("row")).select("row")
        )
    return deduped.select("row.*")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than
    ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_bits``.

    For any ``radius`` of the remaining bits, at least one mask excludes them all. Each remaining
    bit is assigned a non-zero binary vector of dimension ``radius + 1``, and each such vector
    defines a mask of the bits whose vectors are not orthogonal to it. The guarantee holds because
    any ``radius`` vectors share an orthogonal vector. Each mask selects about half of the bits.
    """
    vectors = list(range(1, 2 ** (radius + 1)))
    random.Random(radius).shuffle(vectors)
    free_bits = [
        1 << position for position in range(_BITS) if not fixed_bits >> position & 1
    ]
    assigned = list(zip(free_bits, cycle(vectors)))
    masks = (
        sum(
            bit for bit, bit_vector in assigned if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return [
        fixed_bits | int.from_bytes(mask.to_bytes(_BITS // 8), signed=True)
        for mask in masks
    ]


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into near-duplicate components.

    The components are the same as if every pair within ``radius`` bits had an edge. Each bucket
    emits a spanning forest, so it has fewer edges than members. A bucket with more than
    ``hot_bucket_threshold`` members is split by a second covering family over the bits its mask
    left free. About 16 bits then remain free, which caps a bucket at about 2**16 members for any
    input without losing connectivity.
    """
    masks = covering_masks(radius)
    hash_tables = fingerprints.select(
        "fingerprint",
        F.posexplode(array_literal(masks, "bigint")).alias("table", "mask"),
    )
    bucketed = hash_tables.select("fingerprint", "table", _bucket())
    collisions = bucketed.groupBy("bucket").count().filter("count > 1")
    is_hot = F.col("count") > hot_bucket_threshold
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    members, metrics = stage_with_metrics(
        join_grouped(bucketed.hint("merge"), collisions, "bucket"),
        crowded=F.count_if(is_hot),
    )

    candidates = members.filter(~is_hot).select("fingerprint", "bucket")
    if metrics["crowded"]:
        refined_masks = array_literal(
            [covering_masks(radius, mask) for mask in masks], "array<bigint>"
        )
        hot_members = members.filter(is_hot).withColumn(
            "mask", F.explode(refined_masks[F.col("table")])
        )
        candidates = candidates.union(hot_members.select("fingerprint", _bucket()))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = (
                _spanning_forest(bucket.values.to_numpy(), radius)
                for bucket in batch[0]
            )
            edges = np.array([edge for forest in forests for edge in forest], np.int64)
            yield pa.record_batch(
                list(edges.reshape(-1, 2).T), ["fingerprint", "linked"]
            )

    buckets = candidates.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.select("members").mapInArrow(
        build_edges, "fingerprint long, linked long"
    )


def _bucket() -> Column:
    return F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )


def _spanning_forest(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Pair each non-root fingerprint with the smallest reachable in hops of up to ``radius`` bits."""
    unvisited = np.unique(fingerprints)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbors = unvisited[within_radius]
            unvisited = unvisited[~within_radius]
            frontier.extend(neighbors)
            yield from zip(neighbors, repeat(root))


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Return each row's id, key, fingerprint and ``group``, its component's minimum fingerprint."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    extra_columns = [] if uncut is None else [line_hashes.alias("lines")]
    rows = stage(
        documents.select("doc_id", *document_key(), fingerprint, *extra_columns)
    )
    aliases = rows.select("fingerprint", F.col("fingerprint").alias("former")).limit(0)
    if uncut is not None:
        originals = uncut.select(
            "doc_id", fingerprint.alias("former"), line_hashes.alias("former_lines")
        )
        # Duplicate lines compress so well that even a small file may be too large to broadcast.
        originals = stage(originals.distinct()).hint("merge")
        modified = rows.join(originals, "doc_id").filter("fingerprint != former")
        modified = modified.filter(F.size(F.array_except("lines", "former_lines")) == 0)
        aliases = stage(modified.select("fingerprint", "former").distinct())
    vertices = repartition_for_parallelism(
        stage(rows.select("fingerprint").union(aliases.select("former")).distinct())
    )
    edges = find_hamming_edges(vertices, radius).union(aliases)
    roots = connected_components(edges).toDF("fingerprint", "root")
    return rows.join(roots, "fingerprint", "left").withColumn(
        "group", F.coalesce("root", "fingerprint")
    )
