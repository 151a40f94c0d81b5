"""Pack documents into training sequences using best-fit bin packing with conflicts.

A document is split only if it is longer than a sequence (Ding et al., 2024). The remaining pieces
are assigned, longest first, to the fullest sequence that has room and contains no piece from the
same source or duplicate cluster. This mixes sources within each sequence and prevents a text from
attending to its own duplicate.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import stage_with_count
from tablewright.llm.tokenization import Vocabulary
from tablewright.operators.combine import join_grouped

SEQUENCE_TOKENS = 2048
POOL_DOCUMENTS = 8192

_BIN_BITS = 32


@dataclass(slots=True)
class Bin:
    """A sequence being filled. ``sources`` and ``clusters`` are bitmaps of its contents."""

    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class OpenBins:
    """Bins that are not yet full, indexed by residual capacity."""

    def __init__(self) -> None:
        self._by_residual: dict[int, list[Bin]] = defaultdict(list)
        self._residuals = 0

    def add(self, bin_: Bin) -> None:
        self._by_residual[bin_.residual].append(bin_)
        self._residuals |= 1 << bin_.residual

    def take_tightest(self, size: int, source: int, cluster: int) -> Bin | None:
        """Pop the non-conflicting bin with the smallest residual that fits ``size``, if any."""
        candidate_residuals = self._residuals >> size << size
        while candidate_residuals:
            lowest_bit = candidate_residuals & -candidate_residuals
            bins = self._by_residual[lowest_bit.bit_length() - 1]
            for index, bin_ in enumerate(bins):
                if not (bin_.sources & source or bin_.clusters & cluster):
                    if len(bins) == 1:
                        self._residuals ^= lowest_bit
                    return bins.pop(index)
            candidate_residuals ^= lowest_bit
        return None


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the (bin number, offset) assigned to each (size, source bit, cluster bit) piece."""
    bins, num_bins = OpenBins(), 0
    for size, source, cluster in pieces:
        bin_ = bins.take_tightest(size, source, cluster)
        if bin_ is None:
            bin_ = Bin(num_bins, capacity)
            num_bins = num_bins + 1
        yield bin_.number, capacity - bin_.residual
        bin_.residual -= size
        bin_.sources |= source
        bin_.clusters |= cluster
        if bin_.residual:
            bins.add(bin_)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    clusters: DataFrame | None = None,
    pieces_per_source: int = 1,
) -> DataFrame:
    """Run `pack_sequences` on documents with ``doc_id``, ``source`` and ``text`` columns.

    As in a token store, a document's length includes one end token, so null and empty texts are
    packed too. By default, identical texts form one cluster. Pass ``clusters`` to map each
    ``doc_id`` to a ``cluster`` instead: an id with several uses the smallest, and a null or
    unlisted id has none.
    """
    lengths = documents.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("cluster"),
        (vocabulary.count_tokens(F.col("text")) + 1).alias("n_tokens"),
    )
    if clusters is not None:
        min_clusters = clusters.groupBy("doc_id").agg(F.min("cluster").alias("cluster"))
        lengths = join_grouped(lengths.drop("cluster"), min_clusters, "doc_id", "left")
    return pack_sequences(lengths, capacity, pieces_per_source=pieces_per_source)


def pack_sequences(
    lengths: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_documents: int = POOL_DOCUMENTS,
    pieces_per_source: int = 1,
) -> DataFrame:
    """Build a packing plan from ``doc_id``, ``source``, ``cluster`` and ``n_tokens`` columns.

    Every token is assigned to a sequence. Each output row is a piece: ``n_tokens`` tokens starting
    at ``doc_offset`` in a document, placed at ``bin_offset`` in sequence ``bin_id``. Documents are
    hash-partitioned into pools of about ``pool_documents``, which are packed in parallel. This
    spreads sources and clusters of any size evenly and makes the result independent of the input
    partitioning.

    A source that accounts for a third of the documents limits packing to three documents per
    sequence. If they are too short to fill it, increase ``pieces_per_source``: each source is then
    split round-robin into that many groups, and only pieces in the same group conflict.

    A null source or cluster never conflicts. Rows are deduplicated on all four columns. Null ids
    are packed like any other. Rows with a zero or null token count produce no pieces, and empty
    input returns no rows. Ties are broken by lowest id for documents and in FIFO order for bins.
    Other columns are ignored.
    """
    doc_columns = ["doc_id", "source", "cluster"]
    documents, count = stage_with_count(
        lengths.select(*doc_columns, F.col("n_tokens").cast("long"))
    )
    pool = F.pmod(
        F.xxhash64(*documents.columns), max(math.ceil(count / pool_documents), 1)
    )
    pooled = documents.filter("n_tokens > 0").distinct().withColumn("pool", pool)

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*doc_columns, "n_tokens")]
        )
        full_bins, tail_sizes = np.divmod(table["n_tokens"].to_numpy(), capacity)
        source_bits = _conflict_bits(table["source"], pieces_per_source)
        cluster_bits = _conflict_bits(table["cluster"])
        order = np.argsort(-tail_sizes, kind="stable")[: np.count_nonzero(tail_sizes)]
        pieces = (
            (int(tail_sizes[row]), source_bits[row], cluster_bits[row]) for row in order
        )
        placements = np.zeros((len(table), 2), np.int64)
        placements[order] = np.array(list(pack_best_fit(pieces, capacity))).reshape(
            -1, 2
        )
        return (
            table.append_column("first_bin", [np.cumsum(full_bins) - full_bins])
            .append_column("tail_bin", [full_bins.sum() + placements[:, 0]])
            .append_column("tail_offset", [placements[:, 1]])
        )

    bin_columns = dict.fromkeys(
        ("first_bin", "tail_bin", "tail_offset"), F.lit(None).cast("long")
    )
    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, pooled.withColumns(bin_columns).schema
    )
    offsets = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))
    pieces = packed.select("*", F.posexplode(offsets).alias("piece", "doc_offset"))
    size = F.least(F.col("n_tokens") - F.col("doc_offset"), F.lit(capacity))
    is_tail = size < capacity
    bin_number = F.when(is_tail, F.col("tail_bin")).otherwise(
        F.col("first_bin") + F.col("piece")
    )
    return pieces.select(
        (F.shiftleft("pool", _BIN_BITS) + bin_number).alias("bin_id"),
        F.when(is_tail, F.col("tail_offset")).otherwise(0).alias("bin_offset"),
        *doc_columns,
        "doc_offset",
        size.alias("n_tokens"),
    )


def fill_sequences(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    """Assemble sequences from a packing plan and each document's ``doc_id`` and token ``ids``.

    Each output row has ``bin_id``, the unpadded ``ids``, and the ``doc_ids`` and ``starts`` of its
    pieces, which a trainer uses to build the attention mask. ``tokens`` is deduplicated by id. The
    job fails if a document's token count differs from the plan, for example when its id is null,
    is missing from ``tokens``, or was planned for several texts. An empty plan returns no rows.
    """
    doc_plans = pieces.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("bin_id", "bin_offset", "doc_offset", "n_tokens")
        ).alias("cuts"),
        F.sum("n_tokens").alias("planned"),
    )
    joined = doc_plans.join(
        tokens.select("doc_id", "ids").dropDuplicates(["doc_id"]), "doc_id", "left"
    )
    message = F.format_string(
        "Document %s has not its %s planned tokens", "doc_id", "planned"
    )
    validated = F.when(F.size("ids") == F.col("planned"), F.col("cuts"))
    exploded = joined.select(
        "doc_id", "ids", F.inline(validated.otherwise(F.raise_error(message)))
    )
    token_ids = F.slice(
        "ids", (F.col("doc_offset") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    bin_pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "ids"))
    ).alias("held")
    bins = exploded.withColumn("ids", token_ids).groupBy("bin_id").agg(bin_pieces)
    return bins.select(
        "bin_id", F.flatten("held.ids"), "held.doc_id", "held.bin_offset"
    ).toDF("bin_id", "ids", "doc_ids", "starts")


def _conflict_bits(values: pa.ChunkedArray, bits_per_value: int = 1) -> list[int]:
    """Assign each row one of its value's bits, round-robin. Unique and null values get 0."""
    value_counts = values.drop_null().value_counts().to_pylist()
    repeated = (entry["values"] for entry in value_counts if entry["counts"] > 1)
    bit_cycles = {
        value: cycle(range(index * bits_per_value, (index + 1) * bits_per_value))
        for index, value in enumerate(repeated)
    }
    return [
        1 << next(bit_cycles[value]) if value in bit_cycles else 0
        for value in values.to_pylist()
    ]
