"""Readers with declared schemas and file sources and sinks."""

from lodgeflow.sources.feeds import DataFolder

__all__ = ["DataFolder"]
