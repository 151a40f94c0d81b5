"""End-to-end build of the shop warehouse in resumable stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profile import table_row_counts
from tablewright.plans.sales.reports import sort_monthly_report, compute_monthly_sales
from tablewright.plans.sales.summary import SUMMARY
from tablewright.plans.shop.loading import load_shop
from tablewright.plans.tuning.access_paths import store_access_paths
from tablewright.plans.tuning.statistics import estimate_shop_cardinalities
from tablewright.sources.catalog import SHOP
from tablewright.sources.reading import InputFolder, list_data_files
from tablewright.sources.warehouse import Transaction, Warehouse


def build_shop_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load, statistics, layout and summary stages, then report from the stored summary.

    Each stage is committed with a checkpoint holding the input files' fingerprint. A run skips
    stages already completed for the same input, and starts over if the input has changed.
    """
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stages = {
        "load": partial(load_shop, source=source),
        "statistics": _store_statistics,
        "layout": _store_layout,
        "summary": _store_summary,
    }
    fingerprint = _compute_input_fingerprint(source)
    checkpoint = warehouse.marks.get("build", {})
    completed_stages = (
        checkpoint["finished"] if checkpoint.get("input") == fingerprint else []
    )
    for name, run_stage in stages.items():
        if name not in completed_stages:
            completed_stages = [*completed_stages, name]
            with warehouse.commit() as txn:
                run_stage(txn)
                txn.marks["build"] = {
                    "input": fingerprint,
                    "finished": completed_stages,
                }
    return sort_monthly_report(warehouse[SUMMARY])


def _store_statistics(draft: Transaction) -> None:
    row_counts = table_row_counts({spec.name: draft[spec.name] for spec in SHOP})
    draft.replace_all(
        {
            "row_counts": row_counts,
            "column_estimates": estimate_shop_cardinalities(draft),
        }
    )


def _store_layout(draft: Transaction) -> None:
    store_access_paths(draft, draft)


def _store_summary(draft: Transaction) -> None:
    draft.replace(SUMMARY, compute_monthly_sales(draft))


def _compute_input_fingerprint(source: InputFolder) -> int:
    """Return a hash that changes when an input file is added, removed or rewritten."""
    files = list_data_files(
        source.spark, [path for spec in SHOP for path in source.paths(spec.name)]
    )
    return files.agg(F.zeroifnull(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
