"""Structured Streaming versions of screening, audit de-duplication and per-upload counts.

Each stream reads files as they land in a folder, keeps its progress and
state in a checkpoint folder, and writes with exactly-once semantics, so a
stopped query restarts where it left off without losing or repeating rows.
"""
