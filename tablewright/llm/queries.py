"""Queries that run each corpus operator on the tables in an input folder with standard defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.conversations import repair_conversations
from tablewright.llm.corpus import in_fold, read_table
from tablewright.llm.decontamination import find_overlap
from tablewright.llm.divergence import MIN_DOCUMENTS, TOP_TERMS, profile_sources
from tablewright.llm.language_id import fit_language_model
from tablewright.llm.line_dedup import MAX_EDITS, dedupe_lines
from tablewright.llm.main_text import extract_main_text, fit_token_weights
from tablewright.llm.packing import SEQUENCE_TOKENS, pack_documents
from tablewright.llm.quality import fit_rule_ensemble
from tablewright.llm.sentence_pieces import PieceModel, encode_documents
from tablewright.llm.simhash import near_duplicate_groups
from tablewright.llm.staging import stage
from tablewright.llm.token_store import write_token_store
from tablewright.llm.tokenization import Vocabulary
from tablewright.llm.top_k import quantize, top_k_search
from tablewright.llm.warc import (
    archived_pages,
    assemble_captures,
    read_warc,
    write_warc,
)
from tablewright.operators.combine import union_with_source_label
from tablewright.scratch import new_scratch_path


def pack_training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    separate_near_duplicates: bool = False,
    pieces_per_source: int = 1,
) -> DataFrame:
    """Build a packing plan in which no two pieces of a training sequence share a source or text.

    With ``separate_near_duplicates``, texts in the same SimHash group are treated as identical.
    """
    documents = read_table(spark, data_dir, "documents")
    clusters = None
    if separate_near_duplicates:
        clusters = near_duplicate_groups(documents).withColumnRenamed(
            "component_id", "cluster"
        )
    vocabulary = Vocabulary.load(spark, tokenizer)
    return pack_documents(documents, vocabulary, capacity, clusters, pieces_per_source)


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Fit a rule ensemble on the quality labels with a 20% holdout, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_rule_ensemble(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact top-k search for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and hash the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    report = find_overlap(documents, read_table(spark, data_dir, "benchmark")).report()
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents with a 25% holdout, and predict every document's language."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return documents.select(
        "doc_id", model.identify(F.col("text")).alias("found")
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.mixture").alias("n_languages"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = 0,
) -> DataFrame:
    """Return every document with near duplicates of earlier lines removed."""
    documents = dedupe_lines(
        read_table(spark, data_dir, "documents"), max_edits, min_fuzzy_length
    )
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents to a token store, then read each back via the index and checksum it."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "tokens"),
        Vocabulary.load(spark, tokenizer),
        end_id,
    )
    stored = store.fetch(store.keys(spark), packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each page's record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    # The reader already computes each payload's size and digest, so keep only metadata payloads.
    metadata_payload = F.when(F.col("record_type") == "metadata", F.col("payload"))
    records = stage(
        read_warc(spark, archive_dir).withColumn("payload", metadata_payload)
    )
    return archived_pages(assemble_captures(records)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def audit_source_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
) -> DataFrame:
    """For each source in a language, rank its distinctive terms and the other sources by distance."""
    profiles = profile_sources(read_table(spark, data_dir, "documents"), min_documents)
    parts = {
        "pair": stage(profiles.source_distances()).withColumnRenamed("other", "item"),
        "term": profiles.distinctive_terms(top).withColumnRenamed("term", "item"),
    }
    return union_with_source_label(parts, "part").select(
        "lang", "source", "part", "item", "value", "rank"
    )


def round_trip_sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and hash the ids and the decoded text."""
    model = PieceModel.load(spark, model_file)
    ids = F.col("pieces.ids")
    return stage(
        encode_documents(read_table(spark, data_dir, "documents"), model).select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            F.sha2(model.decode(ids), 256).alias("decoded_sha256"),
            F.element_at("pieces.ends", -1).cast("long").alias("spanned_bytes"),
        )
    )


def repair_chat_logs(
    spark: SparkSession, data_dir: str, report: bool = False
) -> DataFrame:
    """Repair the conversations and return their turns, or the issues found if ``report`` is set."""
    repair = repair_conversations(read_table(spark, data_dir, "conversations"))
    return repair.report() if report else repair.messages()
