"""End-to-end jobs that read landed data, apply operators and write to the store.

Every write is an atomic upsert of a batch that depends only on the inputs, so jobs are idempotent
and can be safely interrupted and rerun.
"""
