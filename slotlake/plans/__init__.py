"""Batch jobs that combine operators with reads and writes. Every job is safe to rerun."""
