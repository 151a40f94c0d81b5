from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.concurrency import run_concurrently
from tablewright.scratch import (
    intermediates_scope,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from tablewright.sources.folder import Folder
from tablewright.sources.reading import create_inline_table
from tablewright.sources.warehouse import Warehouse
from tests.support import Stop, to_multiset


@pytest.fixture
def table(spark):
    return lambda *rows: create_inline_table(spark, rows, "id bigint, part string")


def test_failure_before_commit_leaves_all_tables_unchanged(spark, output, table):
    with Warehouse(spark, output).commit() as txn:
        txn.replace_all({"left": table((1, "a")), "right": table((2, "a"))})
    with pytest.raises(Stop), Warehouse(spark, output).commit() as txn:
        txn.replace("left", table((9, "z")))
        txn.marks["done"] = True
        raise Stop
    reopened = Warehouse(spark, output)
    assert to_multiset(reopened["left"]) == to_multiset([(1, "a")])
    assert to_multiset(reopened["right"]) == to_multiset([(2, "a")])
    assert reopened.marks == {}


def test_table_can_be_overwritten_by_query_that_reads_it(spark, output, table):
    warehouse = Warehouse(spark, output)
    original_df = warehouse.store("t", table((1, "a"), (2, "b")))
    assert to_multiset(
        warehouse.store("t", original_df.filter("id = 2"))
    ) == to_multiset([(2, "b")])
    assert original_df.count() == 2


def test_concurrent_writer_is_rejected(spark, output, table):
    first_writer = Warehouse(spark, output)
    second_writer = Warehouse(spark, output)
    first_writer.store("t", table((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.store("t", table((2, "b")))
    assert to_multiset(Warehouse(spark, output)["t"]) == to_multiset([(1, "a")])


def test_append_and_add_column_preserve_existing_files(spark, output, table):
    warehouse = Warehouse(spark, output)
    original_files = set(warehouse.store("t", table((1, "a"))).inputFiles())
    with warehouse.commit() as txn:
        txn.add_column("t", "note", StringType())
        appended_df = txn.append(
            "t", table((2, "b")).select(F.lit("new").alias("note"), "*")
        )
    assert to_multiset(appended_df) == to_multiset([(2, "b", "new")])
    assert to_multiset(warehouse["t"]) == to_multiset([(1, "a", None), (2, "b", "new")])
    assert original_files < set(warehouse["t"].inputFiles())


def test_replace_partitions_leaves_other_partitions_unchanged(spark, output, table):
    warehouse = Warehouse(spark, output)
    warehouse.store(
        "t", table((1, "01"), (2, "b/c=d"), (3, "gone")), partition_by="part"
    )
    unaffected_files = warehouse.read_partitions("t", "part", ["01"]).inputFiles()
    with warehouse.commit() as txn:
        txn.replace_partitions("t", table((4, "b/c=d")), "part", ["b/c=d", "gone"])
    assert to_multiset(Warehouse(spark, output)["t"]) == to_multiset(
        [(1, "01"), (4, "b/c=d")]
    )
    assert (
        warehouse.read_partitions("t", "part", ["01"]).inputFiles() == unaffected_files
    )


def test_read_partitions_rejects_unpartitioned_table(spark, output, table):
    warehouse = Warehouse(spark, output)
    warehouse.store("t", table((1, "a")))
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.read_partitions("t", "part", ["a"])


def test_reads_and_rewrites_only_range_partitions_for_given_keys(spark, output):
    warehouse = Warehouse(spark, output)
    ids = [n**9 for n in range(-40, 40)]
    with warehouse.commit() as txn:
        txn.replace_in_ranges(
            "t", create_inline_table(spark, [*zip(ids)], "id bigint"), "id"
        )
    original_paths = set(warehouse.paths("t"))
    assert len(original_paths) == 8

    def delete_key(key):
        keys_df = create_inline_table(spark, [(key,)], "id bigint")

        def drop_matching_rows(df):
            assert len(df.inputFiles()) == 1
            return df.subtract(keys_df)

        with warehouse.commit() as txn:
            txn.rewrite_partitions("t", keys_df, drop_matching_rows)
        return len(original_paths & set(warehouse.paths("t")))

    assert [delete_key(key) for key in (ids[0], ids[-1], ids[1])] == [7, 6, 6]
    assert to_multiset(Warehouse(spark, output)["t"]) == to_multiset([*zip(ids[2:-1])])


def test_splitting_oversized_range_partition_preserves_key_lookups(
    spark, output, table, monkeypatch
):
    monkeypatch.setattr("tablewright.sources.warehouse.MOST_RANGE_BYTES", 1)
    rows = [(None, "a"), *((n, "a") for n in range(-50, 50))]
    with Warehouse(spark, output).commit() as txn:
        txn.keep_in_ranges("t", table().schema, "id")
        txn.append("t", table(*rows[::2]))
        assert len(txn.paths("t")) == 8
        txn.append("t", table(*rows[1::2]))
    assert to_multiset(txn["t"]) == to_multiset(rows)
    for row in rows[::25]:
        partition_df = txn.read_partitions(
            "t", "id", txn.partitions_of("t", table(row).select("id"))
        )
        assert row in to_multiset(partition_df) and partition_df.count() < 20


def test_routing_creates_one_table_per_route_including_declared_empty_routes(
    spark, output, table
):
    with Warehouse(spark, output).commit() as txn:
        columns_by_route = {"a": ["id"], "unused": ["part"]}
        txn.replace_routed(
            "all", table((1, "a"), (2, "b")), F.col("part"), columns_by_route
        )
    warehouse = Warehouse(spark, output)
    assert {name: to_multiset(warehouse[name]) for name in warehouse.tables} == {
        "a": to_multiset([(1,)]),
        "b": to_multiset([(2, "b")]),
        "unused": to_multiset([]),
    }


def test_replaced_folders_are_listed_as_unused(spark, output, table):
    warehouse = Warehouse(spark, output)
    with warehouse.commit() as txn:
        txn.replace("other", table((1, "a")), partition_by="part")
        for row in ((1, "a"), (2, "b")):
            txn.append("t", table(row))
    original_paths = warehouse.paths("t")
    assert warehouse.unused_folders() == []
    assert warehouse.store("t", warehouse["t"]).count() == 2
    assert warehouse.unused_folders() == sorted(original_paths)


def test_scope_cleans_up_only_its_own_intermediates(spark):
    def exists(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(1))
    with intermediates_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert exists(scoped_df)
    assert exists(outer_df) and not exists(scoped_df)


def test_intermediate_results_are_written_to_shared_storage(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), rows=F.count("*")
    )
    scratch_root = Folder(
        spark, new_scratch_path(spark, "any").rpartition("/")[0]
    ).path()
    assert metrics == {"rows": 5}
    assert all(
        file.replace(":///", ":/").startswith(scratch_root)
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "any").startswith("hdfs:///shared/any-")
