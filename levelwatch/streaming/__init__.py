"""Structured Streaming jobs: incremental station CSV ingest, live bucket statistics and
continuous live scoring. Every job keeps its progress in a checkpoint folder and writes
each micro-batch idempotently (a rerun of a batch overwrites that batch's output)."""
