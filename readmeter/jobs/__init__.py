"""Batch jobs that read logs and publish tables."""
