"""Byte-level BPE: encoding whole texts to token ids and decoding them.

Texts are cut into pre-tokens for a whole Arrow batch at once. Equal
pre-tokens are found by hash, each different one is merged once and kept in a
cache, and the ids of all texts are gathered from the cache in one step. Each
slice is decoded again and compared with its source bytes, so a hash collision
cannot change a result: such a slice is encoded pre-token by pre-token.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from roadstar.llm.pretokens import token_bounds
from roadstar.llm.words import byte_run_hashes, text_slices

CACHE_PIECES = 1_000_000
"""Pre-tokens that a worker keeps; beyond that the cache starts anew."""


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - ends + lengths, lengths)
    return values[shift + np.arange(len(shift))]


_NONE = np.int32(2**31 - 1)
GROUP = 8192
"""Pre-tokens merged together."""
LONG = 256
"""Pre-tokens of more bytes are merged one by one, with a heap."""

Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Ids one after another, and where those of each piece begin and how many they are."""


class Vocabulary:
    """Tokens of a rank file: ids by bytes, bytes by id, and ids of merged pairs."""

    def __init__(self, lines: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x.strip())}
        tokens = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            tokens[i] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in sorted(pairs)], np.int32)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        # A pre-token that is a token as a whole gets that id, even where merging would end elsewhere.
        flat, begin, length = self.merge(self.bytes, self.starts, self.starts + self.lengths)
        whole = (length == 1) & (flat[np.minimum(begin, len(flat) - 1)] == np.arange(len(tokens)))
        self.whole = {tokens[i]: i for i in np.flatnonzero(~whole & (self.lengths > 0)).tolist()}

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
        """Ids of the pre-tokens ``data[start:end]``."""
        flat, begin, length = self.merge(data, starts, ends)
        if self.whole:
            raw = data.tobytes()
            for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
                if (found := self.whole.get(raw[a:b])) is not None:
                    flat[begin[i]], length[i] = found, 1
        return flat, begin, length

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
        """Merge adjacent pairs, lowest rank first, in many pre-tokens at a time."""
        sizes = ends - starts
        order = np.argsort(sizes, kind="stable")
        begin, length = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        flat, used, i = [], 0, 0
        short = int(np.searchsorted(sizes[order], LONG, "right"))
        while i < short:
            # Pieces of similar length share a matrix of bounded size.
            j = min(short, i + GROUP)
            while j > i + 1 and sizes[order[j - 1]] > 2 * sizes[order[i]] + 8:
                j = i + (j - i) // 2
            group = order[i:j]
            ids, counts = self._merge_group(data, starts[group], sizes[group])
            length[group], begin[group] = counts, used + np.cumsum(counts) - counts
            flat.append(ids)
            used, i = used + len(ids), j
        for k in order[short:].tolist():
            flat.append(self._merge_long(data[starts[k] : ends[k]]))
            begin[k], length[k] = used, len(flat[-1])
            used += len(flat[-1])
        return np.concatenate(flat) if flat else np.zeros(0, np.int32), begin, length

    def _merge_group(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One column per pre-token; every pass joins the best pair of each column."""
        n, longest = len(starts), int(sizes[-1])
        rows, columns = np.arange(longest)[:, None], np.arange(n)
        inside = rows < sizes
        parts = np.full((longest + 1, n), -1, np.int32)  # the last row stands for the end
        parts[:longest] = np.where(inside, self.of_byte[data[np.minimum(starts + rows, len(data) - 1)]], -1)
        after = np.repeat(np.arange(1, longest + 2)[:, None], n, 1)
        after = np.minimum(np.where(after < sizes, after, longest), longest)
        before = np.repeat(np.arange(-1, longest)[:, None], n, 1)
        ranks = np.full((longest + 1, n), _NONE, np.int32)
        ranks[: longest - 1] = self._rank(parts[: longest - 1], parts[1:longest])
        while True:
            best = ranks.argmin(axis=0)
            joined = ranks[best, columns]
            live = np.flatnonzero(joined != _NONE)
            if not len(live):
                break
            i, joined = best[live], joined[live]
            gone = after[i, live]
            follows, precedes = after[gone, live], before[i, live]
            parts[i, live], parts[gone, live], ranks[gone, live] = joined, -1, _NONE
            after[i, live], before[follows, live] = follows, i
            ranks[i, live] = self._rank(joined, parts[follows, live])
            some = np.flatnonzero(precedes >= 0)
            ranks[precedes[some], live[some]] = self._rank(parts[precedes[some], live[some]], joined[some])
        kept = parts.T >= 0
        return parts.T[kept], kept.sum(axis=1)

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """One pre-token; its pairs wait in a heap by rank, then place, so time grows little faster than length."""
        parts = self.of_byte[piece]
        ranks = self._rank(parts[:-1], parts[1:])
        some = np.flatnonzero(ranks != _NONE)
        waiting = (ranks[some].astype(np.int64) << 32 | some).tolist()
        heapq.heapify(waiting)
        n, parts, ranks = len(parts), parts.tolist(), ranks.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while waiting:
            joined, i = divmod(heapq.heappop(waiting), 1 << 32)
            if ranks[i] != joined:  # the pair has changed since
                continue
            gone = after[i]
            follows = after[i] = after[gone]
            parts[i], parts[gone] = joined, -1
            if follows < n:
                before[follows] = i
                ranks[gone] = -1
            for left, right in ((before[i], i), (i, follows)):
                if left >= 0:
                    found = self.pairs.get(parts[left] << 32 | parts[right], -1) if right < n else -1
                    if left < n - 1:
                        ranks[left] = found
                    if found >= 0:
                        heapq.heappush(waiting, found << 32 | left)
        return np.array([x for x in parts if x >= 0], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, or `_NONE`; -1 is no part."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == keys, self.pair_ids[place], _NONE)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


class PieceCache:
    """Ids of pre-tokens by hash; `encode` makes those of pre-tokens not seen yet."""

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], Pieces]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes, self.begin, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat, self.used = np.zeros(1 << 16, np.int32), 0

    def _add(self, hashes: np.ndarray, places: np.ndarray, pieces: Pieces) -> None:
        flat, begin, length = pieces
        while self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used : self.used + len(flat)] = flat
        self.hashes = np.insert(self.hashes, places, hashes)
        self.begin = np.insert(self.begin, places, begin + self.used)
        self.length = np.insert(self.length, places, length)
        self.used += len(flat)

    def ids(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens that begin at `starts`, and how many each has."""
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(byte_run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHE_PIECES:
            self.clear()
        slots = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = slots < len(self.hashes)
        known[inside] = self.hashes[slots[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            self._add(distinct[~known], slots[~known], self.encode(data, starts[new], ends[new]))
            slots = np.searchsorted(self.hashes, distinct)
        lengths = self.length[slots][which].astype(np.int64)
        return gather(self.flat, self.begin[slots][which], lengths), lengths


def encode_slice(
    cache: PieceCache, data: np.ndarray, offsets: np.ndarray, decode: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts of a slice, and the first id of each text (one entry more)."""
    starts, first = token_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    ids, lengths = cache.ids(data, starts)
    if decode is not None and not np.array_equal(decode(ids), data):
        flat, begin, lengths = cache.encode(data, starts, np.append(starts[1:], len(data)))
        ids = gather(flat, begin, lengths)
    return ids, np.concatenate([[0], np.cumsum(lengths)])[first]


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> tuple[Vocabulary, PieceCache]:
    vocabulary = Vocabulary(lines)
    return vocabulary, PieceCache(vocabulary.encode)


def read_ranks(path: str) -> bytes:
    """A rank file's bytes; the jobs send them to each worker once."""
    with open(path, "rb") as f:
        return f.read()


def binary_column(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """An Arrow binary column of the values between the borders, little-endian."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [
        None, pa.py_buffer((borders * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add the columns `token_ids` and `token_ends` to `doc_id` and drop the text.

    Both are binary: little-endian unsigned 32-bit ids, and the byte of the
    text at which each token ends. A null or empty text has no tokens. No
    special tokens are made; their names in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, cache = _vocabulary(shared.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids, first = encode_slice(cache, data, offsets, vocabulary.decode)
                ends = np.cumsum(vocabulary.lengths[ids])
                ends = (ends - np.repeat(offsets[:-1], np.diff(first))).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), _plain(binary_column(ids.astype("<u4"), first)), _plain(binary_column(ends, first))],
                    ["doc_id", "token_ids", "token_ends"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, token_ids binary, token_ends binary")


def _plain(column: pa.Array) -> pa.Array:
    return column.cast(pa.binary())


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add `decoded`, the text's bytes, to rows that have `token_ids`; other columns stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    place = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _vocabulary(shared.value)
        for batch in batches:
            tokens = batch.column(place).cast(pa.large_binary()).fill_null(b"")
            borders = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1, tokens.offset * 8)
            # A batch is decoded in pieces of bounded size.
            row = 0
            while row < len(tokens):
                end = max(row + 1, int(np.searchsorted(borders, borders[row] + (1 << 20), "right")) - 1)
                raw = tokens.buffers()[2]
                ids = np.frombuffer(raw, "<u4", (borders[end] - borders[row]) // 4, borders[row]) if raw else np.zeros(0, "<u4")
                upto = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])
                texts = binary_column(vocabulary.decode(ids), upto[(borders[row : end + 1] - borders[row]) // 4])
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, _plain(texts)], [*part.schema.names, "decoded"])
                row = end

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(run, schema)
