"""Structured Streaming versions of staging, the fact and the rollups.

Every stream reads files with a declared schema, keeps its progress in a
checkpoint folder and writes through an idempotent sink, so a stop and
restart neither loses nor repeats rows.
"""
