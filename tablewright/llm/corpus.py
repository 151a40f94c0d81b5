"""Corpus table loading and the document key shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc", "version"]
_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the two `DOCUMENT_KEY` columns, derived from ``doc_id`` and ``text``.

    The key is never null and sorts documents by id, with null ids last. Rows with the same id but
    different text are distinct documents; rows with the same id and text are the same document.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc.alias("doc"), F.xxhash64("text").alias("version")]


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add the document key, nesting input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*document_key(), F.struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to the given deterministic fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
