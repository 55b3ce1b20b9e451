"""How likely an accident is to be fatal under given circumstances.

A regularised logistic regression over all earlier accidents. Every value of a
circumstance is hashed to a weight of its own, so new values need no table, and
each step of the fit sums gradients over all rows in parallel.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.model import CONDITION_COLUMNS

WEIGHTS = 1 << 16
PENALTY = 0.02
"""Holds back the weights of rare values; chosen on earlier years, where smaller ones fit noise."""
CERTAINTY = 1e-6
"""No accident is given a probability closer to 0 or 1 than this."""


def circumstances() -> dict[str, Column]:
    """What the model may know of an accident, as text; never its casualties or its severity class."""
    derived = {"hour": F.substring("horario", 1, 2), "weekday": F.weekday("data_inversa"), "month": F.month("data_inversa")}
    named = {c: F.col(c) for c in ["uf", "br", "tipo_acidente", *CONDITION_COLUMNS]}
    return {f"_{name}": value.cast("string") for name, value in (derived | named).items()}


def fit_risk(past: DataFrame, folder: str) -> PipelineModel | None:
    """A model of fatal accidents (``mortos`` above 0) from cleaned rows, stored in a new folder; None without rows.

    Only the stored model is free of its learning rows, which tasks could not take along.
    """
    rows = past.select((F.col("mortos") > 0).cast("double").alias("label"), *[c.alias(n) for n, c in circumstances().items()])
    if rows.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=list(circumstances()), outputCol="_features", numFeatures=WEIGHTS)
    fit = LogisticRegression(featuresCol="_features", labelCol="label", regParam=PENALTY, standardization=False, maxIter=40,
                             probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted")
    Pipeline(stages=[hasher, fit]).fit(rows).write().save(folder)
    return PipelineModel.load(folder)


def score_risk(accidents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Accidents with the ``probability`` that each was fatal.

    Nulls and unknown values say nothing. Without a model it is one half.
    """
    if model is None:
        return accidents.withColumn("probability", F.lit(0.5))
    scored = model.transform(accidents.withColumns(circumstances()))
    chance = F.least(F.greatest(vector_to_array("_probability")[1], F.lit(CERTAINTY)), F.lit(1 - CERTAINTY))
    return scored.select(*accidents.columns, chance.alias("probability"))
