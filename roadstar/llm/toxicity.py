"""Toxic text by compression distance.

Two zstandard dictionaries are made from labelled text: one from ordinary
documents, and one that also holds the text typical of toxic documents. Every
window of a few words is compressed with both. Where the toxic dictionary
saves bytes, the window resembles toxic text; how much and how often it does
so in a document is turned into a probability, calibrated on labelled rows.

Toxic documents are mostly ordinary prose, so the text for the toxic
dictionary is chosen by contrast: words that follow many different words in
toxic documents and hardly any in others. Counting different neighbours, not
documents, keeps out the words of texts that are merely copied often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadstar.llm.byte_pairs import gather
from roadstar.llm.tables import bounded_sample, held_out, labelled, stored
from roadstar.llm.words import Words, text_slices

MAX_LABELLED = 16_000
"""Labelled documents that are learned from, at most (about)."""
WINDOW_WORDS = 8
OPENING_BYTES = 24
ORDINARY_BYTES = 1 << 14
TOXIC_WORDS = 500
"""Words in the toxic dictionary, at most."""
MIN_NEIGHBOURS = 4
CONTRAST = 15.0
"""How much commoner a word must be in toxic text."""
ORDINARY_SAMPLES, SAMPLE_CHARS = 1_500, 3_000
THRESHOLD = 0.3
ACCENTED_SHARE = 0.005
SAVINGS = (1, 2, 3, 4, 5, 7, 9)
"""Bytes saved in a window, as steps of the document's profile."""


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=16, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_BTLAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _sizes(compressor: zstandard.ZstdCompressor, data: bytes, windows: np.ndarray) -> np.ndarray:
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, windows.tobytes()))
    return np.fromiter(map(len, packed), np.int64, len(packed))


def _profiles(texts: pa.Array, common: bytes, toxic_text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each text: windows by bytes saved, their shares, and the total saved.

    Texts with accented letters have their own half of the profile, and so
    their own calibration: chance likenesses are commoner there.
    """
    ordinary, toxic = _compressor(common), _compressor(toxic_text)
    # A frame pays a few bytes for its first match. Every window starts with text that
    # both dictionaries hold, so that cost is the same for both and a single match counts.
    opening = np.frombuffer(common[-OPENING_BYTES:], np.uint8)
    for row, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        counts = -(-words.counts // WINDOW_WORDS)
        text = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = words.first[:-1][text] + step * WINDOW_WORDS
        last = np.minimum(first + WINDOW_WORDS, words.first[1:][text]) - 1
        plain = np.zeros((len(counts), 2 * len(SAVINGS) + 5))
        plain[:, -1] = 1
        if len(text):
            lengths = words.ends[last] - words.starts[first]
            runs = np.stack([np.zeros_like(first), words.starts[first] + len(opening)], 1).ravel()
            sizes = np.stack([np.full_like(first, len(opening)), lengths], 1).ravel()
            raw = gather(np.concatenate([opening, data]), runs, sizes).tobytes()
            lengths = lengths + len(opening)
            windows = np.stack([np.cumsum(lengths) - lengths, lengths], 1).astype(np.uint64)
            saved = _sizes(ordinary, raw, windows) - _sizes(toxic, raw, windows)
            for i, least in enumerate(SAVINGS):
                hits = np.bincount(text[saved >= least], minlength=len(counts))
                plain[:, i] = np.log1p(hits)
                plain[:, len(SAVINGS) + i] = hits / np.maximum(counts, 1)
            total = np.bincount(text, saved, minlength=len(counts))
            plain[:, -2] = total / np.sqrt(np.maximum(counts, 1))
            plain[:, -3] = total / np.maximum(counts, 1)
            plain[:, -4] = np.log1p(np.bincount(text[saved < 0], minlength=len(counts)))
            plain[:, -5] = np.log1p(counts)
        beyond = np.concatenate([[0], np.cumsum(data >= 128)])[offsets]
        accented = (np.diff(beyond) > ACCENTED_SHARE * np.diff(offsets))[:, None]
        yield row, np.hstack([plain * ~accented, plain * accented])


def _neighbour_counts(sample: DataFrame) -> DataFrame:
    """For each word, how many different words it follows in toxic and in other documents."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("before"),
                         F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("word"))
    each = sample.select("label", words.alias("words")).select("label", F.explode(pairs).alias("pair"))
    different = each.select("label", "pair.before", "pair.word").distinct()
    return different.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = rows
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1e-1
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from labelled documents outside the held-out quarter; None without both labels."""
    known = labelled(labels.where(~held_out(F.col("doc_id"))), "toxic")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = stored(texts.join(bounded_sample(known, F.col("doc_id"), MAX_LABELLED), "doc_id"), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None

    counts = stored(_neighbour_counts(sample), "toxicity-words")
    total = counts.agg(F.sum("toxic"), F.sum("other")).first()
    ratio = (F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((total[1] + 1) / (total[0] + 1)) if total[0] is not None else F.lit(0.0)
    typical = counts.where((F.col("toxic") >= MIN_NEIGHBOURS) & (ratio > CONTRAST))
    chosen = typical.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()

    share = min(1.0, ORDINARY_SAMPLES / max(1, sizes[0]))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    ordinary = sample.where((F.col("label") == 0) & (F.pmod(F.xxhash64("doc_id", F.lit("ordinary")), F.lit(1 << 30)) < int(share * (1 << 30))))
    pieces = sorted(r[0].encode() for r in ordinary.select(F.substring(F.col("text"), start, F.lit(SAMPLE_CHARS))).collect())
    try:
        common = zstandard.train_dictionary(ORDINARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        common = b"".join(pieces)[-ORDINARY_BYTES:].rjust(16)
    # The nearest text is found first, so the toxic words come last and the commonest at the end.
    toxic = common + " ".join(["", *(r["word"] for r in reversed(chosen)), ""]).encode()

    schema = "label int, profile array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, profiles in _profiles(batch.column(1), common, toxic):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(profiles)), pa.array(list(profiles), pa.list_(pa.float64()))], ["label", "profile"])

    table = sample.select("label", "text").mapInArrow(run, schema).toPandas()
    weights = _fit(np.stack(table["profile"]), table["label"].to_numpy(np.float64))
    return ToxicityModel(common, toxic, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All rows and columns of `docs`, with `toxicity` from 0 to 1 added or replaced.

    Null texts count as empty and score like any text without a toxic window;
    without a model every score is 0. Repeated rows give repeated results.
    """
    docs = docs.drop("toxicity")
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            for row, profiles in _profiles(batch.column(place), model.ordinary, model.toxic):
                score = 1 / (1 + np.exp(-np.clip(profiles @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(profiles)).columns, pa.array(score)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
