"""Batch jobs: each reads input paths, publishes its outputs and returns its main table."""
