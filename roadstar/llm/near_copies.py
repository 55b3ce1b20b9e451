"""Near copies of documents by BagMinHash signatures of word shingles.

A document is a bag: its runs of five words, each with the number of times it
occurs. The signature is made by a Poisson process for every shingle: points
fall at random times on an axis of weight, and a document sees those below its
own count. The axis is cut into levels that double in width, each with a
process of its own, and a point's exact height is only drawn where the count
ends inside its level. Two bags agree in a place of the signature with a
chance equal to their weighted Jaccard similarity.

Documents that agree in a band of the signature are candidates, and candidates
are verified by the exact overlap of their bags. Pairs that are surely too far
apart are told before that by parity sketches: one bit for each cell of a hash,
set where an odd number of shingles falls. Two sketches differ in no more bits
than their bags differ in shingles, so no similar pair is ever left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.operators.components import connected_components
from roadstar.llm.tables import stored
from roadstar.llm.words import Words, mix, run_hashes, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
"""Two bags with similarity 0.8 share no band with a chance of 3 in a million."""
PLACES = BANDS * BAND_ROWS
ROUNDS = 3
"""Comparisons with a new centre; the third in buckets of two bands together."""
WORTHWHILE = 0.01
"""A round that links fewer of its pairs is the last; what is left is decided pair by pair."""
BLOCK_BYTES = 4 << 20
"""Larger buckets are compared block by block; a document counts as its sketch and 1 KB."""
_TEXT_BITS = 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle and count of the distinct shingles of each text, in order.

    A text of fewer than five words has one shingle, all its words.
    """
    hashes = words.hashes()
    first, text = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    values = np.concatenate([run_hashes(hashes, first, first + SHINGLE_WORDS),
                             run_hashes(hashes, words.first[short], words.first[short + 1])])
    keys = np.concatenate([text, short]).astype(np.uint64) << np.uint64(64 - _TEXT_BITS) | values >> np.uint64(_TEXT_BITS)
    keys.sort()
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(heads, len(keys)))
    return (keys[heads] >> np.uint64(64 - _TEXT_BITS)).astype(np.int64), keys[heads] << np.uint64(_TEXT_BITS), counts


def _waits(state: np.ndarray) -> np.ndarray:
    """Exponential waiting times from 64-bit states."""
    return -np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signature of each of `n` bags; an empty bag's places are infinite."""
    weight = np.bincount(text, count, minlength=n)
    best = np.full(n * PLACES, np.inf)
    # One process for each shingle and level (0, 1], (1, 2], (2, 4], (4, 8] ...
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    floor = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(floor, 1)
    seed = mix(shingle[which] + level.astype(np.uint64) * _GOLDEN)
    open_, horizon = np.arange(n)[weight > 0], np.log(PLACES) + 6
    while len(open_):
        # Up to this time a bag sees enough points to fill all places, nearly always.
        limit = np.zeros(n)
        limit[open_] = PLACES * horizon / weight[open_]
        limit = limit[text[which]]
        live = np.flatnonzero(limit > 0)
        state, time = seed[live], np.zeros(len(live))
        while len(live):
            state = mix(state + _GOLDEN)
            time = time + _waits(state) / width[live]
            near = time <= limit[live]
            live, state, time = live[near], state[near], time[near]
            draw = mix(state ^ _GOLDEN)
            height = floor[live] + 1 + ((draw >> np.uint64(32)) % width[live].astype(np.uint64)).astype(np.int64)
            seen = height <= count[which[live]]
            place = ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES)).astype(np.int64)
            np.minimum.at(best, text[which[live[seen]]] * PLACES + place[seen], time[seen])
        open_ = open_[np.isinf(best.reshape(n, PLACES)[open_]).any(axis=1)]
        horizon *= 2
    return best.reshape(n, PLACES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets)
            rows = signatures(*bags(words), end - row)
            starts = np.arange(0, rows.size, BAND_ROWS)
            bands = mix(run_hashes(mix(rows.ravel().view(np.uint64)), starts, starts + BAND_ROWS).reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64))
            content = run_hashes(words.hashes(), words.first[:-1], words.first[1:])
            filled = words.counts > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, end - row),
                pa.array(content.view(np.int64), mask=~filled),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
                ["doc_id", "content", "bands"])


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            text, shingle, count = bags(Words(data, offsets))
            runs = np.repeat(shingle >> np.uint64(_TEXT_BITS), count).astype("<u8")
            borders = np.concatenate([[0], np.cumsum(np.bincount(text, count, minlength=end - row).astype(np.int64))]).tolist()
            parts = [runs[a:b] for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, end - row),
                pa.array([x.tobytes() for x in parts], pa.binary()),
                pa.array([len(x) for x in parts], pa.int64()),
                pa.array([parity_sketch(x) for x in parts], pa.binary())], ["doc_id", "bag", "size", "sketch"])


def parity_sketch(x: np.ndarray) -> bytes:
    """Parity of the number of shingles in each cell, with 4 to 8 cells a shingle.

    The number of cells is a power of two, and a sketch folds to half its
    length by an exclusive or of its halves.
    """
    cells = 4 << max(4, (len(x) - 1).bit_length())
    odd = np.bincount((_numbered(x) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def close_pairs(size: np.ndarray, group: np.ndarray, part: np.ndarray, sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of different groups that may be similar enough, and the bits in which they differ.

    Bags of x and y shingles with similarity s differ in (x + y)(1 - s)/(1 + s)
    of them. Where there are two parts, only pairs across them are compared.
    """
    order = np.argsort(size, kind="stable")
    size, group, part = size[order], group[order], part[order]
    length = np.array([len(sketches[i]) for i in order])
    last = np.searchsorted(size, size / SIMILARITY + 1e-6, "right")
    across = part.min() != part.max()
    left, right, bits = [], [], []
    for width in np.unique(length):
        begin, end = np.searchsorted(length, [width, width + 1])
        stop = last[end - 1]
        folded = np.empty((stop - begin, width // 8), np.uint64)
        for k in range(begin, stop):
            row = np.frombuffer(sketches[order[k]], np.uint64)
            while len(row) > width // 8:
                row = row[: len(row) // 2] ^ row[len(row) // 2 :]
            folded[k - begin] = row
        for i in range(begin, end):
            other = group[i + 1 : last[i]] != group[i]
            if across:
                other &= part[i + 1 : last[i]] != part[i]
            j = np.flatnonzero(other) + i + 1
            if len(j):
                apart = np.bitwise_count(folded[j - begin] ^ folded[i - begin]).sum(axis=1, dtype=np.int64)
                near = apart <= (size[j] + size[i]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6
                left.append(np.full(near.sum(), order[i]))
                right.append(order[j[near]])
                bits.append(apart[near])
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none), np.concatenate(bits or none)


def _undecided(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of different classes in one bucket that may be similar, and how far `apart` they look.

    Buckets are cut into blocks of bounded size, and every two blocks of a
    bucket are compared in a step of their own.
    """
    members = members.join(sketches, "node")
    blocks = members.groupBy("band").agg(F.ceil(F.sum(F.length("sketch") + 1024) / BLOCK_BYTES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    # In a bucket of two, one was the other's centre.
    members = members.join(blocks.where("n > 2").drop("n"), "band").withColumn("part", F.pmod(F.xxhash64("node", F.lit("part")), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    step = F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))
    members = members.select(step.alias("step"), "node", F.xxhash64("class").alias("class"), "part", "size", "sketch")
    kind = members.schema["node"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.RecordBatch:
        columns = [table[c].to_numpy() for c in ("size", "class", "part")]
        a, b, apart = close_pairs(*columns, table["sketch"].to_pylist())
        node = table["node"].combine_chunks()
        return pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b)), pa.array(apart)], ["a", "b", "apart"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the step that the next batch may continue
        for batch in batches:
            steps = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(steps[1:] != steps[:-1]) + 1).tolist(), len(steps)]
            for begin, end in zip(cuts, cuts[1:]):
                if held and held[-1].column(0)[0].as_py() != steps[begin]:
                    yield compare(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(begin, end - begin))
        if held:
            yield compare(pa.Table.from_batches(held))

    found = members.repartition("step").sortWithinPartitions("step").mapInArrow(run, f"a {kind}, b {kind}, apart bigint")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "apart").distinct()


def bag_similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted runs of shingles with repeats."""
    x, y = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
    if len(x) < SIMILARITY * len(y) or len(y) < SIMILARITY * len(x):
        return 0.0
    both = np.sort(np.concatenate([_numbered(x), _numbered(y)]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def _numbered(x: np.ndarray) -> np.ndarray:
    """Make the repeats of a value different: its first, second, third ... occurrence."""
    place = np.arange(len(x))
    head = np.maximum.accumulate(np.where(np.concatenate([[True], x[1:] != x[:-1]]), place, 0)) if len(x) else place
    return mix(x + (place - head).astype(np.uint64) * _GOLDEN)


def _verify(pairs: DataFrame, bag_table: DataFrame) -> DataFrame:
    """The pairs `a`, `b` whose bags are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = zip(batch.column(2), batch.column(3))  # views, one pair at a time
            keep = [bag_similarity(x.as_buffer(), y.as_buffer()) >= SIMILARITY for x, y in bags]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(bag_table.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
    joined = joined.join(bag_table.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "bag_a", "bag_b").mapInArrow(run, f"a {kind}, b {kind}")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """`doc_id`, `class_id` and `kept` for every row with an id.

    Documents belong together when a chain of pairs with similarity 0.8 or more
    joins them; `class_id` is the smallest id of the class, and `kept` is true
    for that document. Texts with the same words are one text and their copies
    are never paired. Null and empty texts are in no class but their own.
    Repeated ids stay separate rows with one class; rows without an id have a
    null class and are kept.

    Documents that share a band form a bucket, and each is compared with one
    centre only, so a group of copies of any size costs one comparison each.
    Buckets that then hold several classes choose new centres and compare them
    with members of other classes, later within buckets that also share a
    second band, as long as that finds links. At last all pairs of different classes that still share a
    bucket are decided: sketches rule out those too far apart, and the others
    are verified, first each document's closest, then what this left apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = stored(texts.where("doc_id is not null").mapInArrow(_sign, f"doc_id {kind}, content bigint, bands array<bigint>"), "signatures")

    first = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("node"))
    first = stored(first, "distinct-texts")
    nodes = signed.join(first.select(F.col("node").alias("doc_id"), F.col("content")), ["doc_id", "content"], "left_semi").dropDuplicates(["doc_id"])
    nodes = stored(nodes.select(F.col("doc_id").alias("node"), "bands"), "bands")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    banded = stored(banded.join(shared, "band"), "shared-bands")
    # The text that the others were made from shares the most bands, and serves best as a centre.
    central = stored(banded.groupBy("node").agg((-F.sum("n")).alias("rank")), "centrality")
    banded = banded.select("node", "band").join(central, "node")

    wanted = banded.select(F.col("node").alias("doc_id")).distinct()
    bag_table = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_bag_rows, f"doc_id {kind}, bag binary, size bigint, sketch binary").dropDuplicates(["doc_id"]), "bags")

    checked = None
    classes = None  # of linked documents; all others are their own

    def decide(pairs: DataFrame) -> tuple[DataFrame, int]:
        """The similar ones among the pairs that are new, and how many were new."""
        nonlocal checked
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        checked = pairs if checked is None else checked.unionByName(pairs)
        return stored(_verify(pairs, bag_table), "similar"), pairs.count()

    def classed(rows: DataFrame, node: str, name: str) -> DataFrame:
        if classes is None:
            return rows.withColumn(name, F.col(node))
        known = classes.select(F.col("node").alias(node), F.col("component").alias(name))
        return rows.join(known, node, "left").withColumn(name, F.coalesce(name, node))

    def join_classes(links: DataFrame) -> None:
        """Only classes that a link joins are looked at again."""
        nonlocal classes
        if classes is None:
            classes = stored(connected_components(links), "classes")
            return
        across = classed(classed(links, "a", "class_a"), "b", "class_b").where("class_a <> class_b")
        across = stored(across.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct(), "joined-classes")
        if across.isEmpty():
            return
        moved = stored(connected_components(across), "moved-classes")
        to = moved.select(F.col("node").alias("component"), F.col("component").alias("to"))
        kept = classes.join(to, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        classes = stored(kept.unionByName(moved.join(classes, "node", "left_anti")), "classes")

    def mixed_buckets() -> DataFrame:
        members = classed(banded, "node", "class")
        mixed = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("band")
        return stored(members.join(mixed, "band"), "mixed-bands")

    members = banded.withColumn("class", F.col("node"))
    for turn in range(ROUNDS):
        buckets = members
        if turn > 1:
            still = members.select("node", "class", "rank").distinct().join(nodes, "node")
            two = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
                F.get("bands", i), F.get("bands", (i + turn - 1) % BANDS), i))
            buckets = still.select("node", "class", "rank", F.explode(two).alias("band"))
        order = F.struct("rank", "node") if turn % 2 == 0 else F.struct(F.xxhash64("node", F.lit(turn)), "node")
        centre = buckets.groupBy("band").agg(F.min_by(F.struct("node", "class"), order).alias("centre"))
        pairs = buckets.join(centre, "band").where("class <> centre.class")
        similar, tried = decide(pairs.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
        found = similar.count()
        if found:
            join_classes(similar)
        if found or not turn:
            members = mixed_buckets()
        if found < WORTHWHILE * tried or members.isEmpty():
            break

    sketches = bag_table.select(F.col("doc_id").alias("node"), "size", "sketch")
    open_ = stored(_undecided(members, sketches).join(checked, ["a", "b"], "left_anti"), "undecided")
    if not open_.isEmpty():
        ends = open_.select("a", "b", "apart", F.explode(F.array("a", "b")).alias("node"))
        closest = ends.groupBy("node").agg(F.min_by(F.struct("a", "b"), F.struct("apart", "a", "b")).alias("pair"))
        join_classes(decide(closest.select("pair.*").distinct())[0])
        join_classes(decide(classed(classed(open_, "a", "class_a"), "b", "class_b").where("class_a <> class_b").select("a", "b"))[0])

    if classes is None:
        classes = first.select("node", F.col("node").alias("component"))
    known = first.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("class_id"))
    out = signed.select("doc_id", "content").join(known, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    nameless = docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return out.unionByName(nameless).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
