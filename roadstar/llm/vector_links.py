"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in two halves, each with a codebook of its own, and a pair of
codes is a cell of the product grid. A vector is stored in its own cell and
looks into the nearest ones, in the order of the summed distances of both
halves. How many cells it visits is measured on a sample: that many find the
target share of links, both to each vector's farthest linked neighbour in the
sample and to neighbours made at exactly the threshold.
Every candidate is then verified by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.operators.components import connected_components
from roadstar.llm.tables import bounded_sample, stored

COSINE = 0.93
RECALL = 0.999
SAMPLE_ROWS = 8_000
"""Vectors that the codebooks and the number of visits are fitted on, about."""
CODE_ROWS = 16
"""Large codebooks are fitted on so many vectors for each code instead."""
PROBES = 2_000
"""Vectors of the sample whose neighbours are looked for."""
CELL_ROWS = 128
"""Vectors of one label that a cell should hold, on average."""
BLOCK = 1_024
"""Vectors compared at once; a fuller cell is cut into blocks that all meet."""


def _distances(half: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((half**2).sum(1)[:, None] - 2 * half @ codes.T + (codes**2).sum(1), 0)


def _codebook(half: np.ndarray, n: int) -> np.ndarray:
    """Lloyd's algorithm from a fixed start."""
    codes = half[np.random.Generator(np.random.PCG64(5)).permutation(len(half))[:n]].copy()
    for _ in range(12):
        near = np.concatenate([_distances(half[i : i + BLOCK], codes).argmin(axis=1) for i in range(0, len(half), BLOCK)])
        for k in np.unique(near):
            codes[k] = half[near == k].mean(axis=0)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    left: np.ndarray
    right: np.ndarray
    visits: int

    def cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of each vector, nearest first."""
        visits = min(visits or self.visits, len(self.left) * len(self.right))
        middle = len(self.left[0])
        sides = [_distances(v, c) for v, c in ((vectors[:, :middle], self.left), (vectors[:, middle:], self.right))]
        ranks = [np.argsort(s, axis=1, kind="stable") for s in sides]
        near = [np.take_along_axis(s, r, 1) for s, r in zip(sides, ranks)]
        # The cell of the i-th and j-th nearest codes comes after i * j - 1 others at least.
        reach = np.minimum(visits // np.arange(1, len(self.left) + 1), len(self.right))
        i = np.repeat(np.arange(len(reach)), reach)
        j = np.arange(len(i)) - np.repeat(np.cumsum(reach) - reach, reach)
        order = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(ranks[0], i[order], 1) * len(self.right) + np.take_along_axis(ranks[1], j[order], 1)

    def places(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells each vector visits before it comes to the given one."""
        middle = len(self.left[0])
        left, right = _distances(vectors[:, :middle], self.left), _distances(vectors[:, middle:], self.right)
        row = np.arange(len(vectors))
        reach = left[row, cells // len(self.right)] + right[row, cells % len(self.right)]
        right.sort(axis=1)
        return np.array([np.searchsorted(r, far - b).sum() for r, far, b in zip(right, reach, left)], np.int64)


def fit_index(vectors: np.ndarray, codes: int) -> MultiIndex:
    """Codebooks from unit vectors, and the visits that reach the target recall."""
    middle = max(1, vectors.shape[1] // 2)
    codes = min(codes, len(vectors))
    index = MultiIndex(_codebook(vectors[:, :middle], codes), _codebook(vectors[:, middle:], codes), 1)
    random = np.random.Generator(np.random.PCG64(6))
    near = vectors[:PROBES]
    noise = random.normal(size=near.shape)
    noise -= (noise * near).sum(1)[:, None] * near
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    made = COSINE * near + np.sqrt(1 - COSINE**2) * noise
    visits = int(np.quantile(index.places(near, index.cells(made)[:, 0]), RECALL, method="higher")) + 1
    cosines = np.concatenate([near[i : i + BLOCK] @ vectors.T for i in range(0, len(near), BLOCK)])
    cosines[cosines < COSINE] = 2
    linked = np.flatnonzero((cosines < 1 - 1e-9).any(axis=1))
    if len(linked):
        a, b = near[linked], vectors[cosines[linked].argmin(axis=1)]
        # Either end can find the link.
        found = np.minimum(index.places(a, index.cells(b)[:, 0]), index.places(b, index.cells(a)[:, 0]))
        visits = max(visits, int(np.quantile(found, RECALL, method="higher")) + 1)
    return MultiIndex(index.left, index.right, visits)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors from a list column without nulls, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(group: pa.Table) -> pa.Table:
    """Links between the visitors and the residents of one block of a cell.

    A link counts for its visitor here, and for its resident too unless that
    one looks into the visitor's own cell and counts the link there.
    """
    group = group.combine_chunks()
    asks = group["visitor"].to_numpy(zero_copy_only=False)
    node, weight = group["node"].to_numpy(), group["weight"].to_numpy()
    vectors = _matrix(group["vector"].combine_chunks() if isinstance(group["vector"], pa.ChunkedArray) else group["vector"])
    here = np.flatnonzero(~asks)
    home = group["home"].to_numpy()
    looks = group["looks"].combine_chunks() if isinstance(group["looks"], pa.ChunkedArray) else group["looks"]
    looks = looks.take(pa.array(here))
    looker, looked = np.repeat(np.arange(len(here)), np.diff(looks.offsets.to_numpy())), looks.flatten().to_numpy()
    linked, edges = [], []
    for begin in range(0, int(asks.sum()), BLOCK):
        who = np.flatnonzero(asks)[begin : begin + BLOCK]
        match = (vectors[who] @ vectors[here].T >= COSINE) & (node[who][:, None] != node[here])
        linked.append((who, match @ weight[here]))
        homes, which = np.unique(home[who], return_inverse=True)
        place = np.minimum(np.searchsorted(homes, looked), len(homes) - 1)
        known = homes[place] == looked
        meets_there = np.zeros((len(homes), len(here)), bool)
        meets_there[place[known], looker[known]] = True
        linked.append((here, weight[who] @ (match & ~meets_there[which])))
        # Nodes of one component of this block are all tied to its smallest node.
        some, other = np.flatnonzero(match.any(axis=1)), np.flatnonzero(match.any(axis=0))
        if len(some):
            part, a, b = match[np.ix_(some, other)], node[who[some]], node[here[other]]
            top = np.iinfo(np.int64).max
            while True:
                fresh_b = np.minimum(b, np.where(part, a[:, None], top).min(axis=0))
                fresh_a = np.minimum(a, np.where(part, fresh_b, top).min(axis=1))
                if (fresh_a == a).all() and (fresh_b == b).all():
                    break
                a, b = fresh_a, fresh_b
            edges.append(np.stack([np.concatenate([node[who[some]], node[here[other]]]), np.concatenate([a, b])], 1))
    who = np.concatenate([w for w, _ in linked]) if linked else np.zeros(0, np.int64)
    counts = np.concatenate([c for _, c in linked]) if linked else np.zeros(0, np.int64)
    ties = np.concatenate(edges) if edges else np.zeros((0, 2), np.int64)
    ties = ties[ties[:, 0] != ties[:, 1]]
    some = counts > 0
    return pa.table({
        "node": np.concatenate([node[who[some]], ties[:, 0]]),
        "n": np.concatenate([counts[some], np.zeros(len(ties), np.int64)]).astype(np.int64),
        "tied_to": pa.array(np.concatenate([np.zeros(int(some.sum()), np.int64), ties[:, 1]]), mask=np.concatenate([np.ones(int(some.sum()), bool), np.zeros(len(ties), bool)]))})


def vector_links(embeddings: DataFrame) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row.

    Vectors with equal labels and a cosine of 0.93 or more are linked. Null
    labels, and vectors that are null, empty, zero or hold a null or a number
    that is not finite, link with nothing and are kept. Equal vectors are compared
    once and counted as often as they occur, and a link that is found counts for
    both its ends. Of rows that share a `vec_id`,
    the vector whose hash is smallest stands for all. Vectors of different lengths are not compared.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    length = F.aggregate("vector", F.lit(0.0).cast("double"), lambda s, x: s + x * x)
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (length > 0) & (length < float("inf"))
    order = Window.partitionBy("vec_id").orderBy(F.xxhash64("label", "vector"))
    usable = rows.where(F.coalesce(sound, F.lit(False))).withColumn("n", F.row_number().over(order)).where("n = 1").drop("n")
    usable = stored(usable.withColumn("same", F.xxhash64("label", "vector")), "vectors")
    groups = usable.groupBy("same", "label").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    groups = stored(groups, "equal-vectors")
    nodes = groups.select(F.col("node").alias("vec_id"), "weight").join(usable, "vec_id").select(
        F.col("vec_id").alias("node"), F.struct("label", F.size("vector").alias("length")).alias("kind"), "weight", "vector")
    nodes = stored(nodes, "distinct-vectors")

    parts = []
    for size in [r["length"] for r in nodes.select("kind.length").distinct().collect()]:  # vector lengths, as a rule one
        some = nodes.where(F.col("kind.length") == size)
        total = some.agg(F.count(F.lit(1)), F.approx_count_distinct("kind")).first()
        codes = int(np.clip(round((total[0] / (total[1] * CELL_ROWS)) ** 0.5), 1, None))
        sample = bounded_sample(some, F.col("node"), max(SAMPLE_ROWS, CODE_ROWS * codes)).select("vector").toPandas()["vector"]
        fitted = np.stack([np.asarray(v, np.float64) for v in sample]) if len(sample) else np.ones((1, size))
        index = fit_index(fitted / np.linalg.norm(fitted, axis=1, keepdims=True), codes)
        parts.append(_visits(some, index))
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = parts[0]
    for more in parts[1:]:
        placed = placed.unionByName(more)

    # Residents of a full cell are dealt over blocks, and so are its visitors; each pair of blocks meets once.
    placed = stored(placed, "cells")
    full = placed.groupBy("kind", "cell").agg(F.sum(F.when(~F.col("visitor"), 1).otherwise(0)).alias("r"), F.count_if("visitor").alias("v"))
    full = full.select("kind", "cell", *[F.greatest(F.ceil(F.col(c) / BLOCK), F.lit(1)).cast("int").alias(n) for c, n in (("r", "resident_blocks"), ("v", "visitor_blocks"))])
    dealt = placed.join(full, ["kind", "cell"])
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = dealt.withColumn("resident_block", F.explode(F.when(F.col("visitor"), every("resident_blocks")).otherwise(F.array(own("resident_blocks")))))
    dealt = dealt.withColumn("visitor_block", F.explode(F.when(F.col("visitor"), F.array(own("visitor_blocks"))).otherwise(every("visitor_blocks"))))
    found = dealt.select("kind", "cell", "resident_block", "visitor_block", "visitor", "node", "weight", "vector", "home", "looks").groupBy(
        "kind", "cell", "resident_block", "visitor_block").applyInArrow(_compare, "node bigint, n bigint, tied_to bigint")
    found = stored(found, "vector-links")

    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    classes = connected_components(found.where("tied_to is not null").select(F.col("node").alias("a"), F.col("tied_to").alias("b")))
    known = groups.join(counts, "node", "left").join(classes, "node", "left").select(
        "same", "label", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    by_id = usable.select("vec_id", "same", "label").join(known, ["same", "label"]).select("vec_id", "n_links", "component_id")
    out = rows.select("vec_id").join(by_id, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _visits(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Every vector in its own cell, and as a visitor in all cells that it looks into."""
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(begin, BLOCK)
                cells = shared.value.cells(_matrix(batch.column(3)))
                width = cells.shape[1]
                home = np.repeat(cells[:, 0], width + 1).astype(np.int32)
                # Only the resident's row carries the cells that its vector looks into.
                ends = np.cumsum(np.tile([width] + [0] * width, batch.num_rows))
                looks = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(cells.ravel().astype(np.int32)))
                cells = np.hstack([cells[:, :1], cells])
                rows = np.repeat(np.arange(batch.num_rows), cells.shape[1])
                visitor = np.tile(np.arange(cells.shape[1]) > 0, batch.num_rows)
                copied = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*copied.columns, pa.array(cells.ravel().astype(np.int32)), pa.array(visitor), pa.array(home), looks],
                    [*copied.schema.names, "cell", "visitor", "home", "looks"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(run, f"{fields}, cell int, visitor boolean, home int, looks array<int>")
