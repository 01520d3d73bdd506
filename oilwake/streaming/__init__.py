"""Structured Streaming jobs that keep the store's tables up to date as downloads land.

Spark may replay a micro-batch after a restart. All writes here are idempotent, so a restart neither
loses nor duplicates data. Results do not depend on micro-batch boundaries.
"""
