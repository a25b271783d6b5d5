"""Composed jobs: batch ingestion, multi-period dashboards, folder entry points."""
