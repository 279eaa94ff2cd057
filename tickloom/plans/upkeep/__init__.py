"""Table maintenance: upserts, compaction and retention."""
