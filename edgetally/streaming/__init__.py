"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, a sink location and a
checkpoint folder, and returns the started query (or queries). Progress and
window state live in the checkpoint, so a stopped job restarts where it left
off. File sinks are exactly once; upsert sinks are idempotent per batch id.
"""
