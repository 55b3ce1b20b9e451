"""Text quality by nearest-neighbour voting in a latent semantic space.

A document is a bag of terms that describe its form: pairs of neighbouring
character classes, and words, lines and windows that repeat. The terms of a
bounded set of labelled documents are weighted and reduced to a few dimensions
by singular value decomposition. These labelled vectors are sent to all workers;
every document is compared with each of them, block by block, and the labels
of the nearest vote, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import bounded_sample, held_out, labelled
from roadstar.llm.text_statistics import count_texts
from roadstar.llm.words import text_slices

MAX_LABELLED = 4_000
"""Labelled vectors that are broadcast, at most (about); 64 numbers each."""
DIMENSIONS = 64
SPARE_DIMENSIONS, ITERATIONS = 16, 8
"""Further columns and rounds of the decomposition, for its accuracy."""
NEIGHBOURS = 15
SHARPNESS = 8
"""Votes weigh the cosine to this power."""
BLOCK = 2_048
"""Documents compared at once."""
THRESHOLD = 0.7


def _character_classes() -> np.ndarray:
    """Lower case, upper case, digits, beyond ASCII, and each other byte by itself."""
    table = np.full(256, 3)
    table[:128] = 4 + np.arange(128)
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = 0, 1, 2
    return np.unique(table, return_inverse=True)[1].astype(np.int32)


_CLASSES = _character_classes()
_KINDS = int(_CLASSES.max()) + 1
_REPEATS = (("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"), ("n_distinct_words", "n_words"))
TERMS = _KINDS * _KINDS + 2 * len(_REPEATS)


def term_matrix(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of term shares, one row per text; a text without words is all zero."""
    n = len(offsets) - 1
    out = np.zeros((n, TERMS), np.float32)
    if not len(data):
        return out
    kind = _CLASSES[data]
    pairs = kind[:-1] * _KINDS + kind[1:]
    for i in range(n):  # a pair across two texts belongs to neither
        a, b = offsets[i], offsets[i + 1] - 1
        if b > a:
            out[i, : _KINDS * _KINDS] = np.bincount(pairs[a:b], minlength=_KINDS * _KINDS)
    out /= np.maximum(np.diff(offsets), 1)[:, None]
    counts = count_texts(data, offsets)
    for i, (part, whole) in enumerate(_REPEATS):
        share = counts[part] / np.maximum(counts[whole], 1)
        out[:, _KINDS * _KINDS + 2 * i] = share
        out[:, _KINDS * _KINDS + 2 * i + 1] = 1 - share
    out[counts["n_words"] == 0] = 0
    return np.sqrt(np.maximum(out, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _main_directions(matrix: np.ndarray) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration.

    Only a few columns more than the result are held, never a square of the terms.
    """
    start = np.random.default_rng(0).standard_normal((matrix.shape[1], DIMENSIONS + SPARE_DIMENSIONS))
    basis = np.linalg.qr(start.astype(np.float32))[0]
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    seen = (matrix @ basis).astype(np.float64)
    values, turn = np.linalg.eigh(seen.T @ seen)
    return basis @ turn[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of good neighbours; 0 for a text without terms."""
        out = np.zeros(len(terms))
        k = min(NEIGHBOURS, len(self.vectors))
        for begin in range(0, len(terms), BLOCK):
            cosines = _unit(terms[begin : begin + BLOCK] @ self.projection) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, near, 1).astype(np.float64), 0) ** SHARPNESS
            total = votes.sum(axis=1)
            out[begin : begin + BLOCK] = np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), 0)
        return np.clip(out, 0, 1)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Vectors of labelled documents outside the held-out quarter; None if there are none."""
    known = labelled(labels.where(~held_out(F.col("doc_id"))), "quality")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = texts.join(bounded_sample(known, F.col("doc_id"), MAX_LABELLED), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(2)):
                rows = [x.tobytes() for x in term_matrix(data, offsets).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = sample.select("doc_id", "label", "text").mapInArrow(run, f"doc_id {kind}, label int, terms binary").toPandas()
    if not len(table):
        return None
    table = table.sort_values(["doc_id", "terms"])
    terms = np.stack([np.frombuffer(t, np.float16) for t in table["terms"]]).astype(np.float32)
    rarity = (np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1).astype(np.float32)
    terms *= rarity
    directions = _main_directions(terms)
    return QualityModel(rarity[:, None] * directions, _unit(terms @ directions), table["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """`doc_id` and `quality_score`, 0 to 1, for every row.

    Null texts count as empty; a text without words scores 0, and so does
    every text without a model. Repeated rows give repeated results.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("quality_score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                scores = shared.value.score(term_matrix(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(scores)], ["doc_id", "quality_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, quality_score double")
