"""Read tables as streams and apply each micro-batch to a warehouse exactly once."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.scratch import intermediates_scope
from tablewright.sources.folder import Folder
from tablewright.sources.reading import InputFolder, count_input_files
from tablewright.sources.warehouse import Transaction, Warehouse

DEFAULT_MICRO_BATCHES = 3
MAX_FILES_PER_TRIGGER = 10_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class RewrittenInputError(Exception):
    """Raised when input that a stream has already consumed was replaced or removed."""


def stream_table(
    source: InputFolder,
    table_name: str,
    warehouse: Warehouse,
    num_batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Read a table's files as a stream of about ``num_batches`` micro-batches of bounded size.

    Files are read in place, and each run ingests those added to a plain directory or committed to
    another job's output. A single-file table is first split into several files under the warehouse
    directory. The input must be append-only: `RewrittenInputError` is raised if a previously
    consumed file or committed directory has been replaced.
    """
    df = source[table_name]
    paths = source.paths(table_name)
    raw_input = None if table_name in source.stored else Folder(source.spark, paths[0])
    if raw_input and not raw_input.is_folder():
        _validate_and_record_input(
            warehouse, table_name, [f"{paths[0]} as of {raw_input.modified_at()}"]
        )
        input_dir, num_files = _split_into_files(
            df, warehouse, f"feeds/{table_name}", num_batches
        )
    else:
        _validate_and_record_input(warehouse, table_name, paths)
        input_dir = raw_input and raw_input.path()
        num_files = count_input_files(df)
    files_per_trigger = min(
        max(math.ceil(num_files / num_batches), 1), MAX_FILES_PER_TRIGGER
    )
    options = {
        "maxFilesPerTrigger": files_per_trigger,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    if input_dir:
        return (
            source.spark.readStream.schema(df.schema)
            .options(**options)
            .parquet(input_dir)
        )
    return source.stored.read_stream(table_name, **options)


def start_micro_batch_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in a warehouse transaction.

    The query stops after processing all available data, unless a trigger ``interval`` such as
    ``"1 minute"`` is given. Writes are idempotent: the batch ID is committed with the batch's
    changes, so a batch that Spark replays after a restart is not applied twice.
    """
    mark_key = f"streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marks.get(mark_key, -1):
            # A replayed batch must still be evaluated to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with intermediates_scope(warehouse.spark), warehouse.commit() as draft:
            process_batch(draft, batch_df)
            draft.marks[mark_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.folder.path(mark_key))
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation
    combines duplicates map-side. The state holds the timestamps of the first and latest
    micro-batches containing the row, and the row is emitted only when they are equal.
    """
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_arrival") == F.max("_arrival")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def find_recurring_keys(
    stream: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Return the keys in each micro-batch that also appeared in an earlier one.

    Each key comes with its ``least_id`` and ``greatest_id`` so far, and ``has_just_come``, which
    is true if the lowest ID first arrived in this batch. Like `deduplicate_stream`, this is an
    aggregation, and it keeps only a few values of state per key.
    """
    min_id_record = F.min(F.struct(id_column, "_arrival"))
    latest_arrival = F.max("_arrival")
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .groupBy(*key)
        .agg(
            min_id_record[id_column].alias("least_id"),
            F.max(id_column).alias("greatest_id"),
            (min_id_record["_arrival"] == latest_arrival).alias("has_just_come"),
            (F.min("_arrival") < latest_arrival).alias("_returns"),
        )
        .filter("_returns")
        .drop("_returns")
    )


def _validate_and_record_input(
    warehouse: Warehouse, table_name: str, paths: list[str]
) -> None:
    """Record a table's input paths, raising an error if a previously recorded one is missing."""
    mark_key = f"inputs/{table_name}"
    if missing_paths := set(warehouse.marks.get(mark_key, [])).difference(paths):
        raise RewrittenInputError(
            f"{table_name} no longer holds {min(missing_paths)}, which a stream has taken in. Streams follow "
            "appends only: give this one a new output folder to start from the table as it is."
        )
    with warehouse.commit() as draft:
        draft.marks[mark_key] = paths


def _split_into_files(
    df: DataFrame, warehouse: Warehouse, mark_key: str, num_files: int
) -> tuple[str, int]:
    """Copy ``df`` once into about ``num_files`` or more files; return their directory and count."""
    if mark_key not in warehouse.marks:
        with warehouse.commit() as draft:
            draft.marks[mark_key] = draft.new_path(mark_key)
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_files)
            )
            writer.parquet(draft.folder.path(draft.marks[mark_key]))
    path = warehouse.marks[mark_key]
    return warehouse.folder.path(path), len(warehouse.folder.names(path))
