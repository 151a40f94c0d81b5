"""Intermediate results, kept on the shared storage that ``spark.checkpoint.dir`` names.

They are Parquet tables, so they outlive a lost executor, later steps read only the columns they
need, and Spark knows their true size when it decides whether to broadcast them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.folder import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on the shared storage."""
    return f"{_get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    The files are kept until the enclosing `intermediates_scope` exits or, if there is none, until
    the application ends.
    """
    spark = rows.sparkSession
    scratch_dir = _scope.get() or TemporaryFolder(spark, _get_shared_root(spark))
    path = scratch_dir.path(uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the named aggregates in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


@contextmanager
def intermediates_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized results on exit, so long-running jobs do not leak storage."""
    scratch_dir = TemporaryFolder(spark, _get_shared_root(spark))
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary folder for local-mode sessions with no checkpoint directory."""
    return f"file:{tempfile.mkdtemp(prefix='tablewright-')}"
