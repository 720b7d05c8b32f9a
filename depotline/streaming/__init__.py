"""Continuous jobs: landed feed files read as a stream, each micro-batch applied to the tables.

Every micro-batch is applied with the same idempotent, order-independent
upserts as the daily batch jobs, so the streaming checkpoint plus those
upserts give an exactly-once effect: a micro-batch replayed after a
restart leaves the tables unchanged.
"""
