"""Chains of accidents that follow one another closely on the same road."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.operators.cleaning import POSITION
from roadstar.operators.components import connected_components
from roadstar.session import stored

METRES, SECONDS = 2_000, 7_200
"""Accidents at most this far apart, in place and in time, are linked."""
CELL = ["uf", "br", "stretch", "slot"]


def clock_seconds(day: Column, time: Column) -> Column:
    """Seconds of a date and an HH:mm:ss text as plain clock time, whatever the session's zone."""
    part = lambda at: F.substring(time, at, 2).cast("long")
    return F.unix_date(day).cast("long") * 86_400 + part(1) * 3_600 + part(4) * 60 + part(7)


def accident_chains(silver: DataFrame) -> DataFrame:
    """Every accident of a chain of two or more, with the chain's first accident and size.

    Accidents without a state, road, kilometre or time of day are left out.

    Roads and time are cut into cells of 2 km by 2 hours. All accidents of a
    cell are linked, so cells are joined into chains instead of accidents, and
    a crowded cell costs no pairs. Two neighbouring cells need only the
    earliest and latest accident at each of their kilometre marks.
    """
    placed = silver.select("id", *POSITION, "uf", "br", (F.col("km") * 1000).cast("long").alias("metre"),
                           clock_seconds(F.col("data_inversa"), F.col("horario")).alias("second"))
    placed = placed.dropna(subset=["uf", "br", "metre", "second"]).withColumns({
        "stretch": F.floor(F.col("metre") / METRES), "slot": F.floor(F.col("second") / SECONDS)})

    marks = placed.groupBy(*CELL, "metre").agg(F.min("id").alias("node"), F.min("second").alias("first"), F.max("second").alias("last"))
    marks = stored(marks.withColumn("node", F.min("node").over(Window.partitionBy(*CELL))), "accident-cells")
    # Each pair of neighbouring cells is met from one side only.
    ahead = F.array(*[F.struct(F.lit(s).alias("stretch"), F.lit(t).alias("slot")) for s, t in ((0, 1), (1, -1), (1, 0), (1, 1))])
    asks = marks.withColumn("step", F.explode(ahead)).select(
        "uf", "br", (F.col("stretch") + F.col("step.stretch")).alias("stretch"), (F.col("slot") + F.col("step.slot")).alias("slot"),
        F.col("metre").alias("from_metre"), F.col("first").alias("from_first"), F.col("last").alias("from_last"), F.col("node").alias("a"))
    near = ((F.col("metre") - F.col("from_metre") <= METRES) & (F.col("first") - F.col("from_last") <= SECONDS)
            & (F.col("from_first") - F.col("last") <= SECONDS))
    links = stored(asks.join(marks, CELL).where(near).select("a", F.col("node").alias("b")).distinct(), "accident-links")

    cells = marks.select(*CELL, "node").distinct().join(connected_components(links), "node", "left")
    chained = placed.join(cells.select(*CELL, F.coalesce("component", "node").alias("chain")), CELL)
    chains = chained.groupBy("chain").agg(F.min(F.struct("second", *POSITION)).alias("first"), F.count(F.lit(1)).alias("chain_accidents"))
    return chained.join(chains.where("chain_accidents > 1"), "chain").select(
        *POSITION, F.col("first.source_file").alias("first_file"), F.col("first.source_row").alias("first_row"), "chain_accidents")
