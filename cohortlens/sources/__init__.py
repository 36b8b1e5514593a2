"""Readers for the stored tables and for raw export files."""
