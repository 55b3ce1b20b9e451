"""Places of accidents on the map, with missing coordinates taken from the same highway."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.operators.cleaning import POSITION

MARK = ["uf", "br", "km"]


def locate_accidents(silver: DataFrame) -> DataFrame:
    """Coordinates for every accident, where they come from and how many km away that is.

    An accident with both coordinates, neither of them 0, keeps them. Others
    take those of the nearest such accident on the same highway of the same
    state; of two equally near ones the lower km counts, then the first
    position. Accidents without a full place or a neighbour have nulls.

    The search runs over kilometre marks, not over accidents: a highway has
    only so many, however many accidents happen on it.
    """
    located = F.coalesce((F.col("latitude") != 0) & (F.col("longitude") != 0), F.lit(False))
    rows = silver.select(*POSITION, *MARK, "latitude", "longitude", located.alias("located"))
    own = F.struct(*POSITION, "latitude", "longitude", "km")
    marks = rows.where(" and ".join(f"{c} is not null" for c in MARK)).groupBy(*MARK).agg(F.min(F.when(F.col("located"), own)).alias("donor"))

    highway = Window.partitionBy("uf", "br").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.last("donor", ignorenulls=True).over(highway.orderBy("km"))
    above = F.last("donor", ignorenulls=True).over(highway.orderBy(F.desc("km")))
    near = marks.select(*MARK, below.alias("below"), above.alias("above"))
    lower = F.col("above").isNull() | (F.col("km") - F.col("below.km") <= F.col("above.km") - F.col("km"))
    near = near.select(*MARK, F.when(lower, F.col("below")).otherwise(F.coalesce("above", "below")).alias("near"))

    joined = rows.join(near, MARK, "left").withColumn("donor", F.when(F.col("located"), own).otherwise(F.col("near")))
    off = F.when(F.col("located"), F.lit(0)).otherwise(F.abs(F.col("km") - F.col("donor.km"))).cast("decimal(11,3)")
    return joined.select(*POSITION, "donor.latitude", "donor.longitude", F.col("donor.source_file").alias("donor_file"),
                         F.col("donor.source_row").alias("donor_row"), off.alias("km_off"))
