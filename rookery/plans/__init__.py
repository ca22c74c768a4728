"""Composed jobs: ingest, the outcome dataset, splits, experiments, reports."""
