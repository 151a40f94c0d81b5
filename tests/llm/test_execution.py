"""Test behavior not visible in query results, such as JVM-only execution and task failures."""

import pytest
from pyspark.sql import DataFrameWriter

from tablewright.llm.__main__ import JOBS, main
from tablewright.llm.files import create_file
from tablewright.llm.queries import benchmark_contamination, remove_repeated_lines
from tests.support import Stop, executed_plan


@pytest.mark.parametrize("job", [benchmark_contamination, remove_repeated_lines])
def test_plans_contain_no_python_operators(spark, sample, monkeypatch, job):
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    result = job(spark, sample)
    plans = "".join(map(executed_plan, [*written_dfs, result]))
    assert written_dfs and not any(
        name in plans for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_file_write_is_atomic_across_task_failure_and_retry(tmp_path):
    path = tmp_path / "shards" / "0.bin"
    with pytest.raises(Stop), create_file(f"file:{path}") as file:
        file.write(b"hal")
        raise Stop
    assert not path.exists()
    for _ in range(2):
        with create_file(f"file:{path}") as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in path.parent.glob("[!.]*")] == [b"whole"]


def test_corpus_job_runs_from_cli(spark, sample, output):
    main(["extract_page_texts", "--data-dir", sample, "--save-to", output], JOBS)
    assert spark.read.parquet(output).columns == ["page_id", "url", "text", "n_chars"]
