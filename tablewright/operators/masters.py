"""Master data operations: code lookups, deduplication, and merging multiple sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import concat_label
from tablewright.operators.combine import get_min_row_per_key, union_with_source_label
from tablewright.sources.warehouse import Transaction

_CODE_TABLE_PREFIX = "codes_"


def get_codes_by_type(
    codes: DataFrame, code_type: str, code_col: str, label_col: str, *extra_cols: str
) -> DataFrame:
    """Return the codes of one type as ``code_col`` and ``label_col``.

    Code values are not unique across types.
    """
    return codes.filter(F.col("code_type") == code_type).select(
        F.col("code_value").alias(code_col),
        F.col("code_name").alias(label_col),
        *extra_cols
    )


def decode_codes(
    df: DataFrame, codes: DataFrame, code_type: str, code_col: str, label_col: str
) -> DataFrame:
    """Look up ``code_col`` and add its label as ``label_col``, or null for unknown codes."""
    return df.join(
        get_codes_by_type(codes, code_type, code_col, label_col), code_col, "left"
    )


def get_code_table_name(code_type: str) -> str:
    """Return the table name that `store_code_tables` uses for a code type."""
    return _CODE_TABLE_PREFIX + code_type


def store_code_tables(
    draft: Transaction, codes: DataFrame, always: Sequence[str]
) -> None:
    """Write one table per code type. Types in ``always`` get a table even if they have no rows."""
    draft.drop(
        *(name for name in list(draft.tables) if name.startswith(_CODE_TABLE_PREFIX))
    )
    target_table = concat_label(_CODE_TABLE_PREFIX, F.col("code_type"))
    required_tables = {
        get_code_table_name(code_type): codes.columns for code_type in always
    }
    draft.replace_routed("codes", codes, target_table, required_tables)


def deduplicate_records(df: DataFrame, key: str, identity_col: str) -> DataFrame:
    """Deduplicate rows that match on every column except ``key``, keeping the smallest key.

    ``merged_rows`` holds the size of each group. Nulls compare as equal, but rows with a null
    ``identity_col`` are never merged.
    """
    match_cols = [column for column in df.columns if column != key]
    null_identity_key = F.when(F.col(identity_col).isNull(), F.col(key)).alias("_apart")
    return (
        df.groupBy(*match_cols, null_identity_key)
        .agg(F.min(key).alias(key), F.count("*").alias("merged_rows"))
        .select(*df.columns, "merged_rows")
    )


def map_duplicates_to_survivors(
    df: DataFrame, survivors_df: DataFrame, key: str, surviving_key: str
) -> DataFrame:
    """Map each key removed by `deduplicate_records` to the key of its surviving record."""
    content = F.struct(*(column for column in df.columns if column != key)).alias(
        "_content"
    )
    merged_df = survivors_df.filter("merged_rows > 1").select(
        content, F.col(key).alias(surviving_key)
    )
    pairs_df = df.select(content, key).join(merged_df, "_content")
    return pairs_df.filter(F.col(key) != F.col(surviving_key)).select(
        key, surviving_key
    )


def merge_masters(masters: Mapping[str, DataFrame], key: str, source: str) -> DataFrame:
    """Merge master tables, taking each key's entire row from the first table that contains it.

    The ``source`` column records which table each row came from.
    """
    ranked_dfs = {
        name: master_df.withColumn("_priority", F.lit(priority))
        for priority, (name, master_df) in enumerate(masters.items())
    }
    return get_min_row_per_key(
        union_with_source_label(ranked_dfs, source), [key], ["_priority"]
    ).drop("_priority")
