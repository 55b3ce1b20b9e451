"""Accident warehouse on Spark: land, clean, load a star and query it.

Layers: raw yearly files are landed as bronze JSON records, cleaned and typed
into silver (in batch or as a stream of queued batches), and loaded into a
star of five dimensions and one fact with two summaries, all as Parquet.
"""

__version__ = "0.1.0"
