"""Course platform jobs: reports, summary columns, review ingestion and schema repair."""
