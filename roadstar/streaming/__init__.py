"""Streaming of the accident warehouse."""
