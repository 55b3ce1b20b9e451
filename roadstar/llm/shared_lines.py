"""Dropping lines that many documents have in common, such as menus and footers.

Every long line becomes a row of hashes, its document and its position. The
rows are divided by ranges of hash and document and sorted, so that one pass
over each part sees the lines with one key together, largest document first:
the first document keeps its lines and the others lose them. A key that a third
of all documents hold is simply cut into several ranges. Only at the borders
between ranges can a pass not tell how many documents hold a key, or whether a
larger one follows; there the lines of at most five documents are left open and
decided from a table with a few rows a range.

What comes out is a compressed bitmap for every document that loses lines, so
texts take no part in the work until somebody applies it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import stored
from roadstar.llm.words import Words, byte_run_hashes, text_slices

MIN_CHARS, MIN_DOCS = 40, 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LINE = "doc_id bigint, text_id bigint, line int, low bigint, high bigint"


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and two hashes of each long line, without outer white space and in lower case."""
    words = Words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    text = np.repeat(np.arange(len(counts)), counts)
    line = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends) - 1
    some = np.flatnonzero(last >= first)
    begin, end = words.starts[first[some]], words.ends[last[some]]
    long_ = end - begin >= MIN_CHARS
    some, begin, end = some[long_], begin[long_], end[long_]
    if len(some):
        # Continuation bytes of UTF-8 are no characters of their own.
        chars = np.append(data & 0xC0 != 0x80, False).view(np.int8)
        long_ = np.add.reduceat(chars, np.stack([begin, end], 1).ravel(), dtype=np.int64)[::2] >= MIN_CHARS
        some, begin, end = some[long_], begin[long_], end[long_]
    lower = _LOWER[data]
    return text[some], line[some], byte_run_hashes(lower, begin, end), byte_run_hashes(255 - lower, begin, end)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(2)):
            text, line, low, high = line_keys(data, offsets)
            ids = [batch.column(i).slice(row, end - row).take(pa.array(text)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(line.astype(np.int32)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64))],
                ["doc_id", "text_id", "line", "low", "high"])


def _later_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows in order of key and then of document, the largest first.

    `docs` is 0 for lines that are surely dropped. At the borders of the input it
    is the number of documents seen with the key, five at most, and `top` the
    largest of them; these lines are still open.
    """
    held, started = None, False

    def decide(rows: pa.RecordBatch, more: bool) -> tuple[pa.RecordBatch, pa.RecordBatch | None]:
        nonlocal started
        doc, low, high = (rows.column(i).to_numpy() for i in (0, 3, 4))
        place = np.arange(len(doc))
        key = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
        begins = np.flatnonzero(key)
        group = np.cumsum(key) - 1
        holder = np.cumsum(key | np.concatenate([[True], doc[1:] != doc[:-1]]))
        holder -= holder[begins][group] - 1
        n = np.minimum(np.maximum.reduceat(holder, begins), MIN_DOCS)[group]
        last = group == group[-1]
        edge = last if not more else np.zeros(len(doc), bool)
        if not started:
            edge = edge | (group == 0)
        sure = (n >= MIN_DOCS) & (holder > 1)
        wait = last & (holder <= MIN_DOCS) if more else np.zeros(len(doc), bool)
        open_ = edge & ~sure
        out = np.flatnonzero((sure | open_) & ~wait)
        started = started or not more or group[-1] > 0
        columns = [rows.column(i).take(pa.array(out)) for i in range(5)]
        docs = np.where(open_, n, 0)[out].astype(np.int32)
        made = pa.RecordBatch.from_arrays([*columns, pa.array(docs), pa.array(doc[begins][group][out])], [*rows.schema.names, "docs", "top"])
        return made, rows.take(pa.array(place[wait])) if more else None

    for batch in batches:
        if batch.num_rows:
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            made, held = decide(rows, True)
            yield made
    if held is not None:
        yield decide(held, False)[0]


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column(2):
            lines = lines.values.to_numpy()
            keep = np.ones(int(lines.max()) // 8 * 8 + 8, bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary()), batch.column(2).value_lengths().cast(pa.int64())],
                                         ["doc_id", "text_id", "keep", "n_dropped"])


def text_ids(docs: DataFrame) -> DataFrame:
    """Documents with integer ids, texts that are not null, and a hash that tells the texts of one id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text"))


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text_id`, `keep` and `n_dropped` of every document that loses lines.

    Lines end at line feeds and are compared without outer white space and with
    the letters A to Z in lower case. A line of 40 characters or more that at
    least five documents hold stays only in the one with the largest id, there
    each time it occurs. `keep` is a zlib-compressed bitmap with one bit a line,
    lowest bit first; lines after its end stay. Rows that share an id are one
    document, with a bitmap for each of its texts (`text_id`, see `text_ids`).
    Rows without an id are not counted and lose nothing; nor do null and empty texts.
    """
    texts = text_ids(docs).where("doc_id is not null")
    lines = stored(texts.mapInArrow(_line_rows, _LINE), "long-lines")
    ordered = lines.repartitionByRange("low", "high", "doc_id").sortWithinPartitions("low", "high", F.desc("doc_id"), "line")
    found = stored(ordered.mapInArrow(_later_holders, f"{_LINE}, docs int, top bigint"), "shared-lines")
    open_ = found.where("docs > 0")
    totals = open_.select("low", "high", "docs", "top").distinct().groupBy("low", "high").agg(F.sum("docs").alias("holders"), F.max("top").alias("largest"))
    late = open_.join(totals, ["low", "high"]).where((F.col("holders") >= MIN_DOCS) & (F.col("doc_id") < F.col("largest")))
    dropped = found.where("docs = 0").select("doc_id", "text_id", "line").unionByName(late.select("doc_id", "text_id", "line"))
    return dropped.groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("lines")).mapInArrow(
        _bitmaps, "doc_id bigint, text_id bigint, keep binary, n_dropped bigint")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.names.index("text")
        texts, maps = batch.column(place), batch.column(batch.schema.names.index("keep"))
        cut = maps.is_valid()
        left = []
        for text, packed in zip(texts.filter(cut), maps.filter(cut)):
            lines = text.as_py().split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8), bitorder="little")
            gone = set(np.flatnonzero(keep == 0).tolist())
            left.append("\n".join([x for i, x in enumerate(lines) if i not in gone]))
        yield batch.set_column(place, "text", pc.replace_with_mask(texts, cut, pa.array(left, texts.type)))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` without the lines that `line_bitmaps` drops, `n_lines` before and `n_dropped`.

    The lines that stay are joined by line feeds. Null and empty texts have one
    empty line. One row comes out for every row; other columns are left out.
    """
    texts = text_ids(docs)
    joined = texts.join(line_bitmaps(docs), ["doc_id", "text_id"], "left").select(
        "doc_id", "text", "keep", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
    return joined.mapInArrow(_apply, joined.schema).drop("keep")
