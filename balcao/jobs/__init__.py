"""Batch jobs that take input and output paths. Each is idempotent and can be rerun after an interruption."""
