"""Reusable DataFrame operators: deduplication, latest-row selection, key
differences, upserts, dense ids, per-group top-k, ordered change detection,
connected components and near-duplicate detection."""
