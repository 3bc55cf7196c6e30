"""Table storage: validated writes, idempotent upserts, snapshots, releases and compaction."""
