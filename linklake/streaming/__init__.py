"""Structured Streaming jobs.

No job uses a watermark: names must be retained indefinitely, and late rows are never dropped. Each
micro-batch upserts only the rows that it changes, so replaying a batch is idempotent.
"""
