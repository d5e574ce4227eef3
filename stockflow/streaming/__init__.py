"""Structured Streaming jobs over the snapshot feed and the movement log.

Sources are folders where load files land; every job keeps its progress in a
checkpoint folder and can be stopped and restarted at any point. Result tables
are Parquet tables updated in place per micro-batch by an idempotent
upsert (see ``stockflow.streaming.sink``).
"""
