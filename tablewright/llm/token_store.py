"""Token ids as raw binary shards, with a minimal perfect hash index for lookup by document key.

A store is a directory containing:

``shards/<n>.bin``
    Raw little-endian token ids. Read in file name order, the documents are sorted by ascending key.
``index/<n>.mph``
    A key count, the pilots of a `perfect_hash`, and one entry per slot: the key's fingerprint,
    shard, offset and length. The fingerprint also determines which index file holds the key.
``catalog``
    A Parquet table of keys and their locations, since the index cannot enumerate keys.
``store.json``
    The manifest: token id dtype, number of index files and each shard's global start offset. It is
    written last, so its presence marks the store as complete.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tablewright.functions.literals import array_literal
from tablewright.llm.batches import map_rows
from tablewright.llm.files import create_file, create_output_folder, open_file
from tablewright.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from tablewright.llm.staging import frugal_settings, stage_with_metrics
from tablewright.llm.tokenization import Vocabulary
from tablewright.sources.folder import Folder
from tablewright.sources.ranges import get_range_index

SHARD_TEXT_BYTES = 128 << 20
KEYS_PER_INDEX_FILE = 1_000_000

_MANIFEST = "store.json"
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_COUNT_TYPE = np.dtype("<i8")
_ENTRY_TYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_SPARK_HASH_SEED = 42
_LOOKUP_BATCH_SIZE = 65_536
_SIZES_SUMMED_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TokenStore:
    """A completed store. It holds no SparkSession, so it can be sent to tasks and data loaders."""

    root: str
    id_type: str
    index_files: int
    shard_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        folder = Folder(spark, path)
        return cls(folder.path(), **json.loads(folder.read_text(_MANIFEST)))

    @property
    def n_tokens(self) -> int:
        """The total number of stored tokens, equal to the end offset of the last shard."""
        return self.shard_starts[-1]

    def __getitem__(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, using four small reads regardless of store size."""
        if not self.n_tokens:
            raise KeyError(doc_id)
        digest = xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        fingerprint = np.array([int.from_bytes(digest, signed=True)])
        with open_file(
            _index_path(self.root, fingerprint[0] % self.index_files)
        ) as index:
            num_keys = int(_read(index, _COUNT_TYPE, 0)[0])
            if not num_keys:
                raise KeyError(doc_id)
            bucket = bucket_indices(fingerprint, num_keys)[0]
            pilot = _read(index, PILOT_TYPE, _COUNT_TYPE.itemsize, first=bucket)
            slot = slot_indices(fingerprint, pilot, num_keys)[0]
            entry = _read(index, _ENTRY_TYPE, _entries_offset(num_keys), first=slot)[0]
        if entry["fingerprint"] != fingerprint[0]:
            raise KeyError(doc_id)
        with open_file(_shard_path(self.root, entry["shard"])) as shard:
            return _read(
                shard, np.dtype(self.id_type), 0, entry["offset"], entry["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            spark.read.schema(_LOCATION_SCHEMA)
            .parquet(f"{self.root}/catalog")
            .select("doc_id")
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` for each distinct key found."""
        root = self.root

        def lookup_locations(rows: Iterator[tuple]) -> Iterator[tuple]:
            for file_id, key_rows in groupby(rows, itemgetter(0)):
                pilots, entries = _read_index(_index_path(root, file_id))
                num_keys = len(entries)
                while num_keys and (
                    batch := list(islice(key_rows, _LOOKUP_BATCH_SIZE))
                ):
                    _, fingerprints, doc_ids = np.array(batch, np.int64).T
                    key_pilots = pilots[bucket_indices(fingerprints, num_keys)]
                    slot_entries = entries[
                        slot_indices(fingerprints, key_pilots, num_keys)
                    ]
                    is_match = slot_entries["fingerprint"] == fingerprints
                    for doc_id, (_, *location) in zip(
                        doc_ids[is_match].tolist(), slot_entries[is_match].tolist()
                    ):
                        yield doc_id, *location

        distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        if not self.n_tokens:
            distinct_keys = distinct_keys.limit(0)
        return map_rows(
            _partition_by_index_file(distinct_keys, self.index_files),
            lookup_locations,
            _LOCATION_SCHEMA,
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per key.

        ``ids`` is an array or, if ``packed``, little-endian unsigned 32-bit integers as bytes.
        Null and unknown keys are dropped, and repeated keys are deduplicated.
        """
        root, id_type = self.root, np.dtype(self.id_type)

        def read_token_ids(locations: Iterator[tuple]) -> Iterator[tuple]:
            for shard_id, shard_locations in groupby(locations, itemgetter(1)):
                with open_file(_shard_path(root, shard_id)) as shard:
                    for location in shard_locations:
                        token_ids = _read(shard, id_type, 0, *location[2:]).astype(
                            "<i4"
                        )
                        yield *location, token_ids.tobytes() if packed else token_ids

        locations = self.locate(keys).repartitionById(len(self.shard_starts), "shard")
        schema = f"{_LOCATION_SCHEMA}, ids {'binary' if packed else 'array<int>'}"
        start = array_literal(self.shard_starts, "bigint")[F.col("shard")] + F.col(
            "offset"
        )
        documents = map_rows(
            locations.sortWithinPartitions("shard", "offset"), read_token_ids, schema
        )
        return documents.select("doc_id", start.alias("start"), "n_tokens", "ids")


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_index_file: int = KEYS_PER_INDEX_FILE,
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id`` and store it under its integer ``doc_id``.

    A null or empty text is stored as ``end_id`` alone. Rows with a null id are dropped. Duplicate
    ids are resolved by keeping the lexicographically smallest text. Other columns are ignored, and
    empty input produces an empty store. ``path`` must be new or empty.

    Excluding its last document, a shard holds less than ``shard_text_bytes`` of text, even if text
    sizes are skewed across ids. Duplicates are combined map-side, before the shuffle.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, path)
    root = folder.path()
    parallelism = spark.sparkContext.defaultParallelism
    texts = documents.dropna(subset="doc_id").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Count the end token as one byte so that empty texts also contribute to the shard size.
    text_size = F.max(F.octet_length("text") + 1).alias("size")
    row_count = F.count("*").alias("rows")
    text_sizes, metrics = stage_with_metrics(
        texts.groupBy("doc_id").agg(text_size, row_count),
        keys=F.count("*"),
        repeated=F.count_if(F.col("rows") > 1),
        size=F.sum("size"),
    )
    if metrics["repeated"]:
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    shard_size = min(shard_text_bytes, math.ceil((metrics["size"] or 1) / parallelism))
    boundaries = _compute_shard_boundaries(text_sizes, metrics["keys"], shard_size)
    index_files = max(math.ceil(metrics["keys"] / keys_per_index_file), parallelism)
    partitioned = texts.repartitionById(
        len(boundaries), get_range_index("doc_id", boundaries)
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id")
    write_shard = partial(_write_shard, root, vocabulary, end_id)
    with frugal_settings(spark):
        sorted_texts.mapInArrow(write_shard, _LOCATION_SCHEMA).write.parquet(
            folder.path("catalog")
        )

    catalog = spark.read.schema(_LOCATION_SCHEMA).parquet(folder.path("catalog"))
    _write_index(catalog, root, index_files)
    tokens_by_shard = dict(catalog.groupBy("shard").sum("n_tokens").collect())
    token_counts = (
        tokens_by_shard.get(shard_id, 0)
        for shard_id in range(max(tokens_by_shard, default=0) + 1)
    )
    shard_starts = list(accumulate(token_counts, initial=0))
    manifest = {
        "id_type": vocabulary.id_type,
        "index_files": index_files,
        "shard_starts": shard_starts,
    }
    folder.publish_text(_MANIFEST, json.dumps(manifest))
    return TokenStore.open(spark, path)


def _compute_shard_boundaries(
    text_sizes: DataFrame, keys: int, shard_size: int
) -> list[int]:
    """Return the minimum key of each shard, splitting each key range by its own cumulative size."""
    ranges = text_sizes.repartitionByRange(keys // _SIZES_SUMMED_PER_TASK + 1, "doc_id")
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("range").orderBy("doc_id")
    ) - F.col("size")
    bucketed = ranges.withColumn("range", F.spark_partition_id()).withColumn(
        "piece", F.floor(preceding_bytes / shard_size)
    )
    return sorted(
        row[-1] for row in bucketed.groupBy("range", "piece").min("doc_id").collect()
    ) or [0]


def _write_shard(
    root: str, vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one sorted partition into a shard file and yield each document's location."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    encode = vocabulary.encoder()
    end_token = np.array([end_id], vocabulary.id_type).tobytes()
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    with create_file(_shard_path(root, shard_id)) as shard:
        for batch in chain([first_batch], batches):
            encoded = (
                ids for chunk in encode(batch["text"]) for ids in chunk.to_pylist()
            )
            token_counts = np.array(
                [shard.write(ids + end_token) for ids in encoded]
            ) // len(end_token)
            locations = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id, np.int32),
                "offset": tokens_written + np.cumsum(token_counts) - token_counts,
                "n_tokens": token_counts,
            }
            yield pa.record_batch(locations)
            tokens_written += token_counts.sum()


def _partition_by_index_file(rows: DataFrame, index_files: int) -> DataFrame:
    """Repartition by index file. XXH64 is one-to-one on integers, so fingerprints never collide."""
    fingerprint = F.xxhash64("doc_id")
    file_id = F.pmod(fingerprint, index_files).cast("int")
    fingerprinted = rows.select(
        file_id.alias("index_file"), fingerprint.alias("fingerprint"), "*"
    )
    return fingerprinted.repartitionById(index_files, "index_file")


def _write_index(catalog: DataFrame, root: str, index_files: int) -> None:
    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        entries = np.fromiter(rows, _ENTRY_TYPE)
        fingerprints = entries["fingerprint"]
        num_keys = len(entries)
        pilots = find_pilots(fingerprints)
        slots = slot_indices(
            fingerprints, pilots[bucket_indices(fingerprints, num_keys)], num_keys
        )
        with create_file(_index_path(root, TaskContext.get().partitionId())) as index:
            for section in (
                np.array([num_keys], _COUNT_TYPE),
                pilots,
                entries[np.argsort(slots)],
            ):
                index.write(section.tobytes())
        yield (num_keys,)

    entries = _partition_by_index_file(catalog, index_files).select(*_ENTRY_TYPE.names)
    map_rows(entries, write_partition, "size long").write.format("noop").mode(
        "append"
    ).save()


def _read_index(path: str) -> tuple[np.ndarray, np.ndarray]:
    with open_file(path) as index:
        num_keys = int(_read(index, _COUNT_TYPE, 0)[0])
        pilots = _read(
            index, PILOT_TYPE, _COUNT_TYPE.itemsize, count=bucket_count(num_keys)
        )
        return pilots, _read(
            index, _ENTRY_TYPE, _entries_offset(num_keys), count=num_keys
        )


def _read(
    file: pa.NativeFile, kind: np.dtype, start: int, first: int = 0, count: int = 1
) -> np.ndarray:
    """Read ``count`` elements from index ``first`` of the array at byte offset ``start``."""
    data = file.read_at(int(count) * kind.itemsize, start + int(first) * kind.itemsize)
    return np.frombuffer(data, kind, int(count))


def _entries_offset(size: int) -> int:
    return _COUNT_TYPE.itemsize + bucket_count(size) * PILOT_TYPE.itemsize


def _shard_path(root: str, number: int) -> str:
    return f"{root}/shards/{number:07d}.bin"


def _index_path(root: str, number: int) -> str:
    return f"{root}/index/{number:07d}.mph"
