"""Structured Streaming versions of the incremental jobs.

Each job reads its fact table as a file stream with a fixed schema,
checkpoints its progress under the shared checkpoint folder and writes to
a sink that survives restarts: file sinks commit each micro-batch exactly
once, and keyed results are kept as an idempotent per-batch update log.
"""
