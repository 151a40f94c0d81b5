from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tablewright import cli
from tablewright.jobs import JOBS
from tablewright.plans.shop import products, sql
from tests.stated_results import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_a_command():
    usage = cli.build_parser().format_help()
    assert set(EXPECTED_SQL_BY_JOB) <= set(JOBS)
    assert all(job.__name__ in usage for job in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    history_args = parse_args(
        "customer_order_history --data-dir in --since 2024-05-06".split()
    )
    assert (history_args.since, history_args.customer_id) == (date(2024, 5, 6), 42)
    search_args = parse_args(
        "find_products --data-dir in --no-published --max-price 7".split()
    )
    assert search_args.job is products.find_products
    assert (search_args.published, search_args.max_price, search_args.category) == (
        False,
        7,
        None,
    )


def test_result_is_printed_to_stdout(sample, capsys):
    cli.main(["table_row_counts", "--data-dir", sample])
    assert "shop_order_items" in capsys.readouterr().out


def test_query_tables_runs_sql_against_data_dir(spark, odd, output):
    statement = sql.QUARTER_OR_PENDING_ORDERS
    cli.main(
        [
            "query_tables",
            "--data-dir",
            odd,
            "--statement",
            statement,
            "--save-to",
            output,
        ]
    )
    assert_matches_sql(spark.read.parquet(output), odd, statement)


def test_save_to_writes_result_and_fails_if_path_exists(spark, sample, output):
    command = ["low_stock_products", "--data-dir", sample, "--save-to", output]
    cli.main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
    assert_matches_sql(spark.read.parquet(output), sample, sql.LOW_STOCK_PRODUCTS)
