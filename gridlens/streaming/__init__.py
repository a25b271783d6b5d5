"""Structured Streaming ingestion of landed feed responses."""

__all__ = []
