"""Counts over whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.words import Words, byte_run_hashes, mix, run_hashes, text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words"]

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?;:,."))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_CHAR_START = (np.arange(256) & 0xC0) != 0x80
REPEAT_WORDS = 3


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its hash occurs twice in its text, and whether it came before."""
    key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of `COUNTS` for each text of a slice."""
    words = Words(data, offsets)
    n = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]

    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    hashes = words.hashes()
    owner = np.repeat(np.arange(n), words.counts)
    first, text = words.windows(REPEAT_WORDS)
    twice, _ = _repeats(text, run_hashes(hashes, first, first + REPEAT_WORDS))
    covered = np.zeros(len(words), bool)
    for step in range(REPEAT_WORDS):
        covered[first[twice] + step] = True
    _, seen = _repeats(owner, hashes)

    # Lines end at a line feed or at the end of their text; lines without a word do not count.
    feeds = np.flatnonzero(data == 10)
    line_ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    line_starts = np.sort(np.concatenate([feeds + 1, offsets[:-1]]))
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    _, repeated = _repeats(line_text, byte_run_hashes(data, line_starts, line_ends))

    return {
        "n_words": words.counts,
        "word_chars": per_text(in_word & _CHAR_START[data]),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_upper": per_text(_UPPER[data]),
        "n_digits": per_text(_DIGIT[data]),
        "n_marks": per_text(_MARK[data]),
        "n_distinct_words": words.counts - np.bincount(owner[seen], minlength=n),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            counts = count_texts(data, offsets)
            columns = [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns], ["doc_id", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the counts of `COUNTS` for every row; a null text counts as empty."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {doc_id}", *(f"{c} bigint" for c in COUNTS)])
    return docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_count_batches, schema)
