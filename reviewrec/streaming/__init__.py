"""Structured Streaming: ingestion with quarantine, running reports, scoring.

Every query keeps its progress in a checkpoint folder and writes through an
idempotent sink, so stopping it at any point and starting it again on the
same checkpoint neither loses nor repeats a record.
"""
