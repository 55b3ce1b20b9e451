"""Preparing text corpora for training: deduplication, scoring, mixing and tokens."""
