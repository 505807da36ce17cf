"""Batch jobs that read sources, apply operators and update the warehouse."""
