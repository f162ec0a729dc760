"""Structured Streaming jobs that keep tables up to date between nightly refreshes.

Hospital records arrive days late and must not be dropped, so a watermark could never evict state.
The jobs therefore avoid Spark's state store: each micro-batch is reduced by the batch operators
and merged into a table under its batch number, which makes replays idempotent.
"""
