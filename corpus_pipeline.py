"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output, and the input directory. All but the last
preserve the input schema, including any columns besides ``doc_id``, ``text``, ``lang``, ``source``
and ``n_chars``. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cli import main
from tablewright.llm.corpus import read_table
from tablewright.llm.decontamination import find_overlap
from tablewright.llm.language_id import (
    fit_language_model,
    filter_by_language_confidence,
)
from tablewright.llm.line_dedup import dedupe_lines
from tablewright.llm.packing import pack_documents
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.staging import frugal_settings
from tablewright.llm.tokenization import Vocabulary
from tablewright.scratch import intermediates_scope
from tablewright.sources.folder import Folder
from tablewright.sources.warehouse import Warehouse

_PROGRESS_NAME = "corpus_pipeline"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not confidently match the languages of the labelled documents.

    Null texts and texts without letters are dropped. A document with a null ``lang`` is classified
    by its text like any other; if no document has a ``lang``, all texts containing a letter are
    kept. Texts are never truncated, a tie between languages does not drop a document, and duplicate
    rows get the same result.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and update ``n_chars``.

    Ties are broken by lowest document id, then earliest line. Texts and lines are never truncated.
    Documents that are null or end up blank are dropped. Duplicate rows get the same result.
    """
    deduped_df = dedupe_lines(docs).filter(F.col("text").rlike(r"\S"))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each group of near duplicates.

    Texts are compared in full, both in their current form and, if lines were removed, in their
    original form from the input directory. Null and blank texts form one group, and duplicate rows
    are reduced to one.
    """
    has_input = Folder(spark, sf_dir).exists("documents.parquet")
    original_df = read_table(spark, sf_dir, "documents") if has_input else None
    return drop_near_duplicates(docs, uncut=original_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words, or a whole item, with the benchmark.

    Each text is searched in full and independently of the others, so there are no ties. Null and
    empty texts count as clean, and duplicate rows get the same result.
    """
    return find_overlap(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences, returning one row per chunk.

    A long text spans as many sequences as it needs; a null or empty text contributes only its end
    token. Chunks of equal length are packed in ascending id order. Duplicate rows are packed once.
    """
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage's output as Parquet.

    Outputs are stored in ``output_dir`` under the stage names. An interrupted run resumes after its
    last completed stage. The pipeline restarts if all stages completed or the input path changed.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    previous_input_dir, completed_stages = warehouse.marks.get(
        _PROGRESS_NAME, (None, 0)
    )
    if previous_input_dir != sf_dir or completed_stages == len(STAGES):
        completed_stages = 0
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, start=1):
        if stage_number > completed_stages:
            with intermediates_scope(spark), frugal_settings(
                spark
            ), warehouse.commit() as txn:
                txn.replace(stage_name, stage_fn(spark, docs, sf_dir))
                txn.marks[_PROGRESS_NAME] = [sf_dir, stage_number]
        docs = warehouse[stage_name]
    return docs


if __name__ == "__main__":
    main(jobs=[run])
