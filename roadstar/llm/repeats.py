"""Removing passages that occur more than once in a corpus.

A passage counts as repeated when a run of 35 words occurs anywhere else. The
runs are suffixes of the texts cut at that depth. All suffixes are sorted and
divided by ranges, each as long a prefix as its share of the data needs, so that
equal ones are neighbours however many there are. One pass over each range finds
them; only its first and last suffix may have their equal in the next range, and
these are compared in a table with two rows a range.

Only suffixes that can have a partner are built. Each run of 35 words has a
smallest 8-word hash, its anchor, which depends on nothing outside the run; a
run whose anchor occurs once in the corpus is unique. Suffixes are carried as
two hashes (the first 8 words, and the words below them), not as words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadstar.llm.tables import stored
from roadstar.llm.words import Words, mix, run_hashes, text_slices

RUN_WORDS, PREFIX_WORDS = 35, 8
_SPAN = RUN_WORDS - PREFIX_WORDS + 1


def _sliding(values: np.ndarray, size: int, take: np.ufunc) -> np.ndarray:
    """`take` (minimum or maximum) over each full window of `size` values."""
    out, width = values, 1
    while width * 2 <= size:
        out, width = take(out[:-width], out[width:]), width * 2
    return take(out[: len(values) - size + 1], out[size - width :]) if size > width else out


class Runs:
    """Runs of 35 words of some texts, with their anchors."""

    def __init__(self, words: Words):
        self.hashes = words.hashes()
        self.first, self.text = words.windows(RUN_WORDS)
        if len(self.first):
            n = len(self.hashes) - PREFIX_WORDS + 1
            at = np.arange(n)
            self.prefix = run_hashes(self.hashes, at, at + PREFIX_WORDS)
            self.smallest = _sliding(self.prefix, _SPAN, np.minimum)
            self.anchor = self.smallest[self.first]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every place that is the anchor of a run around it."""
        if not len(self.first):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        inside = np.zeros(len(self.smallest), np.uint64)
        inside[self.first] = self.anchor
        edge = np.zeros(_SPAN - 1, np.uint64)
        reach = _sliding(np.concatenate([edge, inside, edge]), _SPAN, np.maximum)
        places = np.flatnonzero(reach == self.prefix)
        owner = self.text[np.minimum(np.searchsorted(self.first, places, "right") - 1, len(self.first) - 1)]
        return np.maximum(owner, 0), self.prefix[places]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            text, hashes = Runs(Words(data, offsets)).anchors()
            borders = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            anchors = pa.ListArray.from_arrays(pa.array(borders), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), anchors], ["text_id", "anchors"])


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes whose anchor occurs elsewhere; a text that comes again is left out."""
    seen: set[int] = set()
    for batch in batches:
        ids = batch.column(0).to_numpy()
        fresh = np.array([not (i in seen or seen.add(i)) for i in ids.tolist()], bool)
        batch = batch.filter(pa.array(fresh))
        for row, end, data, offsets in text_slices(batch.column(1)):
            runs = Runs(Words(data, offsets))
            if not len(runs.first):
                continue
            known = np.sort(batch.column(2).slice(row, end - row).flatten().to_numpy().view(np.uint64))
            wanted = _inside(runs.anchor, known)
            first, text = runs.first[wanted], runs.text[wanted]
            below = run_hashes(runs.hashes, first + PREFIX_WORDS, first + RUN_WORDS)
            # Equal suffixes of one text are repeated already; one of them meets the other texts.
            _, once, times = np.unique(_in_text(text, runs.prefix[first] ^ mix(below)), return_index=True, return_counts=True)
            start = (first - _first_word(runs, text)).astype(np.int32)[once]
            yield pa.RecordBatch.from_arrays([
                pa.array(batch.column(0).to_numpy()[row + text[once]]), pa.array(start), pa.array(runs.prefix[first[once]].view(np.int64)),
                pa.array(below[once].view(np.int64)), pa.array(times > 1)],
                ["text_id", "start", "prefix", "below", "twice"])


def _in_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _first_word(runs: Runs, text: np.ndarray) -> np.ndarray:
    """First word of each given text; texts with a run begin with their first run."""
    return runs.first[np.searchsorted(runs.text, text)]


def _inside(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes in order, those equal to the one before or after, or to another in their text.

    The first and the last suffix come along as `open`, since their equal may lie outside.
    """
    held, opened = None, False  # the last suffix so far, and whether it equals the one before it

    def made(columns: list, open_: bool) -> pa.RecordBatch:
        # Only open suffixes are still to be compared.
        hashes = [pa.array(c) if open_ else pa.nulls(len(c), pa.int64()) for c in columns[2:4]]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns[:2]), *hashes, pa.array(np.full(len(columns[0]), open_))], ["text_id", "start", "prefix", "below", "open"])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is None:
            yield made([c[:1] for c in columns], True)
        else:
            columns = [np.concatenate([h, c]) for h, c in zip(held[0], columns)]
        _, _, prefix, below, twice = columns
        same = (prefix[1:] == prefix[:-1]) & (below[1:] == below[:-1])
        repeated = np.append(same, False) | np.insert(same, 0, held is not None and held[1]) | twice
        opened = held is not None or len(prefix) > 1
        held = [c[-1:] for c in columns], bool(repeated[-1])
        yield made([c[:-1][repeated[:-1]] for c in columns], False)
    if held is not None:
        if held[1]:
            yield made(held[0], False)
        if opened:
            yield made(held[0], True)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Where repeated runs start, by text.

    `texts` has `text_id`, equal for equal texts, and `text`. Returns `text_id`,
    `copies` (rows with this text) and `starts` (first words of its repeated runs;
    of equal runs in one text, one is listed), for texts that have either. Every run of a text with two copies or more is repeated.
    """
    anchored = stored(texts.mapInArrow(_anchor_rows, "text_id bigint, anchors array<bigint>"), "anchors")
    long_ = anchored.where(F.size("anchors") > 0)
    copies = long_.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"))
    several = copies.where("copies > 1")
    single = long_.dropDuplicates(["text_id"]).select("text_id", F.explode("anchors").alias("anchor"))
    single = stored(single, "anchors-of-texts")
    shared = single.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = single.distinct().join(shared, "anchor").groupBy("text_id").agg(F.collect_list("anchor").alias("shared"))
    suffixes = texts.join(marks, "text_id").select("text_id", "text", "shared").mapInArrow(
        _suffix_rows, "text_id bigint, start int, prefix bigint, below bigint, twice boolean")
    order = ["prefix", "below", "text_id", "start"]
    ordered = stored(suffixes, "suffixes").repartitionByRange(*order).sortWithinPartitions(*order)
    equal = stored(ordered.mapInArrow(_equal_neighbours, "text_id bigint, start int, prefix bigint, below bigint, open boolean"), "equal-suffixes")
    borders = equal.where("open").groupBy("prefix", "below").agg(F.collect_list(F.struct("text_id", "start")).alias("equal")).where(F.size("equal") > 1)
    found = equal.where("not open").select("text_id", "start").unionByName(borders.select(F.explode("equal")).select("col.*"))
    starts = found.groupBy("text_id").agg(F.collect_list("start").alias("starts"))
    return several.join(starts, "text_id", "full")


def _all_places(words: Words, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """First words of all runs equal to a listed run of the same text."""
    if not len(start):
        return np.zeros(0, np.int64)
    first, owner = words.windows(RUN_WORDS)
    runs = _in_text(owner, run_hashes(words.hashes(), first, first + RUN_WORDS))
    listed = np.searchsorted(first, words.first[:-1][text] + start)
    return first[_inside(runs, np.sort(runs[listed]))]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.names.index("text")
        for row, end, data, offsets in text_slices(batch.column(place)):
            words = Words(data, offsets)
            part = batch.slice(row, end - row)
            edge = np.zeros(len(words) + 1, np.int64)
            starts = part.column(part.schema.names.index("starts"))
            lengths = starts.value_lengths().fill_null(0).to_numpy()
            first = _all_places(words, np.repeat(np.arange(end - row), lengths), starts.flatten().to_numpy())
            whole = np.flatnonzero(part.column(part.schema.names.index("copies")).fill_null(0).to_numpy() > 1)
            whole = whole[words.counts[whole] >= RUN_WORDS]
            np.add.at(edge, first, 1)
            np.add.at(edge, first + RUN_WORDS, -1)
            np.add.at(edge, words.first[whole], 1)
            np.add.at(edge, words.first[whole + 1], -1)
            gone = np.cumsum(edge[:-1]) > 0
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            text = words.without(gone)
            columns = [text if n == "text" else part.column(i) for i, n in enumerate(part.schema.names) if n not in ("starts", "copies")]
            names = [n for n in part.schema.names if n not in ("starts", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts.astype(np.int64)), pa.array(np.diff(removed).astype(np.int64))], [*names, "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """`doc_id`, `text` without repeated passages, `n_words` before and `n_removed`.

    The columns in `keep` come along as the struct `row`.

    Every word covered by a run of 35 words that also starts at another place,
    in this text or any other, is removed; runs are judged on the texts as they
    came. White space between kept words stays. Null texts count as empty, and
    texts of fewer than 35 words are never changed. One row comes out for every
    row, repeated rows included (they are copies of each other).
    """
    row = [F.struct(*keep).alias("row")] if keep else []
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *row)
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    found = stored(repeated_runs(texts.select("text_id", "text")), "repeated-runs")
    joined = texts.join(found, "text_id", "left").drop("text_id")
    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return joined.mapInArrow(_cut, StructType([*joined.drop("copies", "starts").schema.fields, *counts]))
