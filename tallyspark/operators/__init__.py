"""Reusable DataFrame operators: keyed writes, ordered scans, top-k, chunking,
retrieval and batch inference."""
