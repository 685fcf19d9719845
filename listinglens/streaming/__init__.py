"""Structured Streaming versions of the listing reports."""

__all__ = [
]
