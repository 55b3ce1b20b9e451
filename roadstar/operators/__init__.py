"""Operators of the accident warehouse."""
