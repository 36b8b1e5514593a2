"""Batch jobs that write tables: ingest, snapshots and published reports."""
