"""Idempotent batch jobs that run operators and write the results to a warehouse."""
