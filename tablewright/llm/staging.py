"""Materialize intermediate results of full-corpus jobs with a low disk and memory footprint."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

_LOW_FOOTPRINT_SETTINGS = {
    # Spark keeps a completed step's shuffle files until garbage collection runs. Deleting them
    # eagerly limits peak disk usage to that of the largest step instead of the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches of text are held off-heap, in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and eager shuffle file cleanup for actions run inside the block."""
    original = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    changed_keys = [
        key for key, value in _LOW_FOOTPRINT_SETTINGS.items() if original[key] != value
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, _LOW_FOOTPRINT_SETTINGS[key])
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original[key])


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` once in the shared checkpoint folder so they survive executor loss."""
    with frugal_settings(rows.sparkSession):
        return materialize(rows)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and evaluate the named aggregates in the same pass."""
    with frugal_settings(rows.sparkSession):
        return materialize_with_metrics(rows, **metrics)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    with frugal_settings(rows.sparkSession):
        return materialize_counted(rows)
