"""Command-line entry point for the corpus jobs: ``python -m tablewright.llm --help``."""

from tablewright.cli import main
from tablewright.llm import queries

JOBS = (
    queries.archive_pages,
    queries.extract_page_texts,
    queries.identify_languages,
    queries.score_quality,
    queries.remove_repeated_lines,
    queries.group_near_duplicates,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.pack_training_sequences,
    queries.export_token_ids,
    queries.round_trip_sentence_pieces,
    queries.audit_source_divergence,
    queries.repair_chat_logs,
)

if __name__ == "__main__":
    main(jobs=JOBS)
