"""Batch jobs that combine operators and write their tables under a target directory."""
