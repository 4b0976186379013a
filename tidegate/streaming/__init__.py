"""Structured Streaming jobs. Each ``start_...`` function returns its running query.

Spark replays interrupted micro-batches. Every batch handler here is idempotent, so a stream resumes
from its checkpoint without losing or duplicating rows.
"""
