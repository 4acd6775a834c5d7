"""Batch jobs that write tables, logs and pages. Jobs are idempotent unless documented otherwise."""
