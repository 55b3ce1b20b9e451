"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. Within a source, the documents below a
threshold hash are taken, and the threshold is where the running total of
words reaches the source's budget. It is found from histograms of words by
source and hash bucket: only the bucket in which the budget ends is divided
again, until it holds one document. Nothing is sorted, and a larger budget
always takes the documents of a smaller one and more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.tables import stored

WEIGHTS = (3, 1, 2)
"""Weights of the sources in code-point order, repeating."""
TOTAL_SHARE = 1.5
"""Words of the mix, as a share of all words."""
MAX_COPIES = 2
"""A source is taken this many times at most."""
HASH_BITS, BUCKET_BITS = 60, 12


def _ranked(sources: DataFrame) -> DataFrame:
    """Sources with `rank` 0, 1, ... in order, numbered range by range."""
    ordered = sources.repartitionByRange("bucket_source").sortWithinPartitions("bucket_source")
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per partition
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row["part"], before))
        before += row["count"]
    offsets = placed.sparkSession.createDataFrame(offsets, "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", rank)


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Add `target` to a table of `bucket_source` and `source_size`.

    Words are shared by weight. A source stops at `most` times its size, and
    what it leaves is shared again by weight until no source is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double")
    ranked = stored(_ranked(sources).select("bucket_source", "source_size", weight.alias("weight")), "source-weights")
    limit = most * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    full, rate, before = F.lit(False), 0.0, -1
    while True:
        row = ranked.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.sum(F.when(~full, F.col("weight"))),
                         F.count(F.when(full, 1))).first()
        if row[2] == before or not row[1]:
            break
        before, rate = row[2], (share * total - row[0]) / row[1]
        full = F.col("weight") * rate >= limit
    return ranked.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("weight") * rate))


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash below which each source's documents fill its `budget`."""
    found: list[DataFrame] = []
    open_ = budgets.select("bucket_source", "budget", F.lit(0).cast("bigint").alias("low"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        width = 1 << shift
        span = width << BUCKET_BITS
        inside = docs.join(open_, "bucket_source").where((F.col("hash") >= F.col("low")) & (F.col("hash") - F.col("low") < span))
        bucket = F.shiftright(F.col("hash") - F.col("low"), shift)
        sums = inside.groupBy("bucket_source", "low", "budget", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        running = Window.partitionBy("bucket_source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(running))
        # The budget ends in the first bucket whose running total exceeds it.
        last = sums.where((F.col("upto") > F.col("budget")) & (F.col("upto") - F.col("words") <= F.col("budget")))
        low = F.col("low") + F.col("bucket") * width
        left = F.col("budget") - F.col("upto") + F.col("words")
        last = stored(last.select("bucket_source", low.alias("low"), left.alias("budget"), "words", "rows"), "thresholds")
        single = (F.col("rows") == 1) | F.lit(shift == 0)
        nearer = F.col("words") - F.col("budget") < F.col("budget")
        found.append(last.where(single).select("bucket_source", F.when(nearer, F.col("low") + width).otherwise(F.col("low")).alias("threshold")))
        open_ = last.where(~single).select("bucket_source", "budget", "low")
        if open_.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: int = MAX_COPIES,
    keep: list[str] | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns `doc_id`, `size` (words; a null text has none), `source_size`,
    `target` (words wanted from its source), `copies` and `taken` (words taken,
    repeats counted), with the columns in `keep` as the struct `row`. A null source is one
    source, ordered last. Each source comes within half of one document of its
    target; rows that are equal in every respect are taken together. The same
    documents are taken in every run.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"),
        # An equals sign sorts before a tilde, so the null source comes last.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")).alias("bucket_source"),
        F.xxhash64(F.lit("mix"), "doc_id", text).bitwiseAND((1 << HASH_BITS) - 1).alias("hash"),
        *([F.struct(*keep).alias("row")] if keep else []),
    )
    sized = stored(keyed.drop("row"), "document-sizes")
    sources = sized.groupBy("bucket_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    targets = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = stored(targets, "source-targets")
    thresholds = _thresholds(sized, targets.where(F.col("budget") > 0))
    plan = targets.join(thresholds, "bucket_source", "left")
    copies = F.col("whole") + F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False)).cast("bigint")
    # Sizes are read again from their small table, unless the rows themselves are wanted.
    mixed = (keyed if keep else sized).join(plan, "bucket_source").withColumn("copies", copies)
    return mixed.withColumn("taken", F.col("copies") * F.col("size")).drop(
        "bucket_source", "hash", "weight", "whole", "budget", "threshold")
