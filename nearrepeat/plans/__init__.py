"""Whole jobs that write tables, resume after a stop and merge idempotently."""
