"""Stretches of text in which the same words come again and again.

A run is a stretch of words that repeats with some smallest period for at least
two periods and twelve words, and that no neighbouring word continues. Its first
word and the one a period later begin a maximal pair: the same words follow
both, up to the end of the run, and the words before them differ. Conversely,
a maximal pair that lies no further apart than the words it shares is a run, if
no third place with these words lies between the two.

Such pairs are found from the bottom up in the tree of intervals of the sorted
suffixes. Each interval carries its places in order and the word to their left
while they agree in it; two intervals that meet are compared only if their left
words differ, the smaller one place by place with the larger. Intervals whose
places all have one left word are never built, which leaves few in most texts.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from heapq import merge
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.words import Words, mix, run_hashes, text_slices

MIN_WORDS = 12
SHARED = MIN_WORDS // 2
"""Words that the two places of a run share at least."""
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_COMPARED = 1 << 18
"""Words compared in one step."""


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places in the order of the words that follow them, by doubling."""
    n = len(words)
    order = np.argsort(words)
    ranked = words[order]
    rank, place = np.empty(n, np.int64), np.arange(n)
    changed = ranked[1:] != ranked[:-1]
    tied, step = place, 1
    while True:
        head = np.concatenate([[True], changed])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(head, place[: len(tied)], 0))]
        tied = tied[~(head & np.append(changed, True))]
        if not len(tied):
            return order
        members = order[tied]
        after = members + step
        key = rank[members] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        sort = np.argsort(key)
        order[tied], key = members[sort], key[sort]
        changed, step = key[1:] != key[:-1], step * 2


def _shared_from(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many equal words follow each pair of places."""
    shared, open_, n = np.zeros(len(a), np.int64), np.arange(len(a)), len(words)
    while len(open_):
        ahead = np.arange(max(1, _COMPARED // len(open_)))
        left, right = ((x[open_] + shared[open_])[:, None] + ahead for x in (a, b))
        same = (np.maximum(left, right) < n) & (words[np.minimum(left, n - 1)] == words[np.minimum(right, n - 1)])
        some = np.where(same.all(axis=1), len(ahead), same.argmin(axis=1))
        shared[open_] += some
        open_ = open_[some == len(ahead)]
    return shared


def shared_lengths(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Words that each suffix, in order, shares with the one before it.

    Where the words to the left of both are equal, the suffixes one place
    earlier are neighbours too and share one word more. So only the others
    are compared, which takes n log n steps even if all words are equal.
    """
    n = len(words)
    before = np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    own = (before == 0) | (words[np.arange(n) - 1] != words[before - 1])
    own[[0, order[0]]] = True
    first = np.flatnonzero(own)
    reach = np.zeros(n, np.int64)
    reach[first] = first + _shared_from(words, first, before[first])
    reach[order[0]] = order[0]
    place = np.arange(n)
    return (reach[np.maximum.accumulate(np.where(own, place, 0))] - place)[order]


class Interval(NamedTuple):
    """Places that share some words: sorted lists of growing length, and their left word if they have one."""

    places: list[list[int]]
    left: int | None


def _meet(a: Interval, b: Interval, shared: int, left: list[int], found: list[tuple[int, int, int]]) -> Interval:
    """Join two intervals whose places share `shared` words, and note the runs between them."""
    if sum(map(len, a.places)) < sum(map(len, b.places)):
        a, b = b, a
    alike = a.left is not None and a.left == b.left
    if not alike:
        few = list(merge(*b.places))
        for i, x in enumerate(few):
            cuts = [(places, bisect(places, x)) for places in a.places]
            low = max((places[k - 1] for places, k in cuts if k), default=x)
            high = min((places[k] for places, k in cuts if k < len(places)), default=x)
            pairs = [(low, x)] if not i or few[i - 1] < low else []
            pairs += [(x, high)] if i + 1 == len(few) or few[i + 1] > high else []
            for start, again in pairs:
                if 0 < again - start <= shared and again - start + shared >= MIN_WORDS and left[start] != left[again]:
                    found.append((start, again - start + shared, again - start))
    places: list[list[int]] = []
    for some in sorted([*a.places, *b.places], key=len):
        if places and len(some) < 2 * len(places[-1]):
            places[-1] = sorted(places[-1] + some)
        else:
            places.append(some)
    return Interval(places, a.left if alike else None)


def _interval_runs(places: list[int], shared: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """Runs among neighbouring suffixes; `shared` has what each shares with the one before."""
    found: list[tuple[int, int, int]] = []
    open_: list[tuple[int, Interval]] = []
    part = Interval([places[:1]], left[places[0]])
    for x, depth in zip([*places[1:], None], [*shared[1:], 0]):
        while open_ and open_[-1][0] >= depth:
            inner, group = open_.pop()
            part = _meet(group, part, inner, left, found)
        if x is not None:
            open_.append((depth, part))
            part = Interval([[x]], left[x])
    return found


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, in this order."""
    order = suffix_order(words)
    shared = shared_lengths(words, order)
    left = np.concatenate([[0], words[:-1]])
    deep = shared >= SHARED
    turns = np.flatnonzero(deep[1:] & (left[order[1:]] != left[order[:-1]])) + 1
    begins = np.flatnonzero(~deep)
    found = []
    for group in np.unique(np.searchsorted(begins, turns, "right") - 1):
        begin, end = begins[group], begins[group + 1] if group + 1 < len(begins) else len(order)
        # Numbers small enough for plain lists: the places of one interval, and the words to their left.
        places = order[begin:end]
        sides = dict(zip(places.tolist(), left[places].tolist()))
        found += _interval_runs(places.tolist(), shared[begin:end].tolist(), sides)
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Runs of some texts, with places counted over all of them, and the text of each."""
    hashes, owner = words.hashes(), np.repeat(np.arange(len(words.counts)), words.counts)
    # Equal words of different texts get different values, so nothing is shared between texts.
    values = mix(hashes + owner.astype(np.uint64) * _GOLDEN)
    left = np.concatenate([np.zeros(1, np.uint64), values])
    first, text = words.windows(SHARED)
    keys = run_hashes(values, first, first + SHARED)
    order = np.argsort(keys)
    place, keys = first[order], keys[order]
    again = (keys[1:] == keys[:-1]) & (left[place[1:]] != left[place[:-1]])
    some = np.zeros(len(words.counts), bool)
    some[text[order[1:][again]]] = True
    chosen = np.flatnonzero(some[owner])
    if not len(chosen):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    runs = runs_of(values[chosen])
    runs[:, 0] = chosen[runs[:, 0]]
    return runs, owner[runs[:, 0]]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets)
            runs, text = text_runs(words)
            start, length, period = runs.T
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, start + length, -1)
            borders = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
            fields = [pa.array(x) for x in (start - words.first[text], length, period)]
            listed = pa.ListArray.from_arrays(pa.array(borders), pa.StructArray.from_arrays(fields, [f.name for f in RUNS.value_type]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), words.without(np.cumsum(edge[:-1]) > 0), listed], ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` with every run cut to its first period, and `runs`.

    A run has its `start` (word number from 0), `length` and `period` in words;
    runs come in order of start, then period. A word is removed if any run has
    it after that run's first period. White space between kept words stays.
    Null texts count as empty and have no runs. One row comes out for every
    row, repeated rows and rows without an id included; other columns are left
    out. A text is worked on whole, so the longest one must fit into a task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_collapse, f"doc_id {kind}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>")
