"""Combinations of circumstances under which accidents are fatal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions import round_half_up_ratio

CIRCUMSTANCES = ["causa_acidente", "tipo_acidente", "fase_dia", "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo", "sentido_via"]
LEAST_PERCENT = 1


def fatal_circumstances(silver: DataFrame) -> DataFrame:
    """Accidents and fatal ones for every combination that covers 1% of all accidents or more.

    A combination fixes values of any of the eight columns, and a null in the
    result means that it leaves a column open. No combination is more frequent
    than its rarest value, so rare values are set aside first. At most 100
    values of a column are left, and accidents collapse to their combinations
    before these are counted in all ways.
    """
    pairs = silver.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in CIRCUMSTANCES])).alias("p"))
    total = silver.count()
    counts = pairs.where("p.v is not null").groupBy("p.c", "p.v").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") * 100 >= total * LEAST_PERCENT).select("c", "v").collect()  # 800 values at most
    kept = {c: [r["v"] for r in frequent if r["c"] == c] for c in CIRCUMSTANCES}

    common = silver.select(*[F.when(F.col(c).isin(kept[c]), F.col(c)).alias(c) for c in CIRCUMSTANCES], (F.col("mortos") > 0).cast("int").alias("fatal"))
    alike = common.groupBy(*CIRCUMSTANCES).agg(F.count(F.lit(1)).alias("n"), F.sum("fatal").alias("fatal"))
    cube = alike.cube(*CIRCUMSTANCES).agg(
        F.sum("n").alias("accidents"), F.coalesce(F.sum("fatal"), F.lit(0)).alias("fatal_accidents"), *[F.grouping(c).alias(f"open_{c}") for c in CIRCUMSTANCES])
    fixed = reduce(lambda a, b: a & b, [(F.col(f"open_{c}") == 1) | F.col(c).isNotNull() for c in CIRCUMSTANCES])
    return cube.where(fixed & (F.col("accidents") * 100 >= total * LEAST_PERCENT)).select(
        *CIRCUMSTANCES, "accidents", "fatal_accidents", round_half_up_ratio(F.col("fatal_accidents"), F.col("accidents")).alias("fatal_share"))
