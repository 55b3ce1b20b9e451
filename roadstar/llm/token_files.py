"""Token ids of a corpus as compressed binary frames with an index.

Every document is one zstandard frame of its little-endian ids. All frames
share a dictionary trained on serialized ids, so even short documents compress
well and any document can be read alone: its row holds the hash of the
dictionary, the position of its first id in the whole corpus and the number of
its ids. Rows are Parquet, in ascending order of `doc_id`, beside a small table
with the dictionary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.byte_pairs import PieceCache, encode_slice
from roadstar.llm.words import text_slices

DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 1_500
"""Documents that the dictionary is trained on, about."""
SAMPLE_BYTES = 1 << 14
"""Serialized ids of each sampled document that are used, at most."""
LEVEL = 1


@lru_cache(maxsize=2)
def _piece_cache(tokenizer: str) -> PieceCache:
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True  # names of special tokens in a text are ordinary text

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [e.ids for e in library.encode_batch_fast(pieces, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.int32, int(length.sum()))
        return flat, np.cumsum(length) - length, length

    return PieceCache(encode)


def _encoded(texts: pa.Array, tokenizer: str, end_id: int, dtype: str) -> Iterator[tuple[int, list[bytes]]]:
    """Serialized ids of the texts, slice by slice, each with the end id."""
    cache = _piece_cache(tokenizer)
    for row, end, data, offsets in text_slices(texts):
        ids, first = encode_slice(cache, data, offsets)
        closed = np.insert(ids, first[1:], end_id).astype(dtype).tobytes()
        borders = ((first + np.arange(len(first))) * np.dtype(dtype).itemsize).tolist()
        yield row, [closed[a:b] for a, b in zip(borders, borders[1:])]


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, dtype: str) -> bytes:
    """A zstandard dictionary from the serialized ids of a bounded sample.

    Fewer than eight usable documents give an empty dictionary.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("dictionary")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, frames in _encoded(batch.column(0), tokenizer, end_id, dtype):
                yield pa.RecordBatch.from_arrays([pa.array([f[:SAMPLE_BYTES] for f in frames], pa.binary())], ["ids"])

    sample = sorted(bytes(r[0]) for r in chosen.select("text").mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=LEVEL).as_bytes() if len(sample) >= 8 else b""
    except zstandard.ZstdError:  # samples too small or too alike
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write `path`/frames and `path`/dictionary.

    `tokenizer` is the JSON of a byte-level BPE tokenizer of the tokenizers
    library. Null texts count as empty and hold the end id alone. Rows with
    equal `doc_id` stay separate documents, ordered by a hash of their text;
    a null `doc_id` comes first.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    vocabulary = _vocabulary_size(tokenizer)
    dtype = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
    dictionary = train_dictionary(texts, tokenizer, end_id, dtype)
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()[:16]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, start = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary)), 0
        width = np.dtype(dtype).itemsize
        for batch in batches:
            for row, frames in _encoded(batch.column(1), tokenizer, end_id, dtype):
                lengths = np.array([len(f) // width for f in frames], np.int64)
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(frames)), pa.array(starts), pa.array(lengths), pa.array([packer.compress(f) for f in frames], pa.binary())],
                    ["doc_id", "start_in_part", "n_tokens", "frame"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    tie = F.xxhash64("text")
    ordered = texts.repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions(F.col("doc_id"), tie)
    frames = ordered.mapInArrow(run, f"doc_id {kind}, start_in_part bigint, n_tokens bigint, frame binary")
    frames = frames.withColumns({"part": F.spark_partition_id(), "dictionary_hash": F.lit(dictionary_hash)})
    frames.write.option("compression", "none").parquet(f"{path}/frames")
    spark.createDataFrame([(dictionary_hash, dictionary, dtype)], "dictionary_hash string, dictionary binary, dtype string").coalesce(1).write.parquet(f"{path}/dictionary")


def _vocabulary_size(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: `doc_id`, `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers; `start` counts the ids
    of all documents before this one. A filter on `doc_id` reads only the row
    groups that can hold it.
    """
    frames = spark.read.parquet(f"{path}/frames")
    saved = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, dtype, dictionary_hash = bytes(saved["dictionary"]), saved["dtype"], saved["dictionary_hash"]
    sizes = frames.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row per file
    totals = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    before = spark.createDataFrame([(r["part"], n) for r, n in zip(sizes, totals)], "part int, before bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            if set(batch.column(4).to_pylist()) - {dictionary_hash}:
                raise ValueError("a frame was made with another dictionary")
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                ids = [np.frombuffer(unpacker.decompress(f), dtype).astype("<u4").tobytes() for f in part.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    kind = frames.schema["doc_id"].dataType.simpleString()
    placed = frames.join(F.broadcast(before), "part").select("doc_id", F.col("start_in_part") + F.col("before"), "n_tokens", "frame", "dictionary_hash")
    return placed.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
