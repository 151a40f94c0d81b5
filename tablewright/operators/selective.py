"""Filter a large table by another table's keys to reduce the data scanned and shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import is_broadcastable

MAX_LITERAL_KEYS = 200


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys_df``.

    Data skipping requires literals, so small key sets use an IN filter. Larger ones use a semi join.
    """
    key_rows = keys_df.select(key).take(MAX_LITERAL_KEYS + 1)
    if len(key_rows) > MAX_LITERAL_KEYS:
        return df.join(keys_df, key, "left_semi").select(df.columns)
    return df.filter(F.col(key).isin([row[key] for row in key_rows]))


def prefilter_by_batch_keys(df: DataFrame, batch_df: DataFrame, *key: str) -> DataFrame:
    """Return a superset of the rows in ``df`` whose key appears in ``batch_df``.

    Spark cannot broadcast the left side of an outer or anti join, or tell that a batch is still
    small after a join, so it would shuffle the large table. Prefiltering reduces that to a scan.
    """
    if is_broadcastable(df):
        return df
    return df.join(batch_df.select(*key).distinct(), list(key), "left_semi")


def filter_by_key_range(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the batch's min/max key range, which enables data skipping."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(min_key, max_key))
