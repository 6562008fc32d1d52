"""Incremental table updates from streams of register entries and scores.

Entries can arrive years late and must not be dropped, so no watermark is used. State is kept in the persisted
tables: each micro-batch commits one table version, which makes replays idempotent.
"""
