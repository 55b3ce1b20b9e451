"""Different spellings of one municipality, cause or accident type."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMINED = ["municipio", "causa_acidente", "tipo_acidente"]


def plain_form(text: str) -> str:
    """A text without accents, in upper case, with single blanks."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", bare.upper())


def unify_spellings(silver: DataFrame) -> DataFrame:
    """Every text of the examined columns with its usual spelling.

    Texts with one plain form are spellings of one thing, municipalities only
    within a state. The usual spelling is the most frequent one, of equally
    frequent ones the first in code point order. Spark has no function that
    takes accents apart, so Python does, once for each distinct text.
    """
    @F.pandas_udf("string")
    def form(texts: pd.Series) -> pd.Series:
        return texts.map(plain_form)

    state = {"municipio": F.col("uf")}
    named = [F.struct(F.lit(c).alias("column_name"), state.get(c, F.lit(None).cast("string")).alias("uf"), F.col(c).alias("text")) for c in EXAMINED]
    texts = silver.select(F.explode(F.array(*named)).alias("t")).select("t.*").where("text is not null")
    counted = texts.groupBy("column_name", "uf", "text").agg(F.count(F.lit(1)).alias("rows")).withColumn("form", form("text"))
    things = counted.groupBy("column_name", "uf", "form").agg(
        F.min_by("text", F.struct(-F.col("rows"), F.col("text"))).alias("usual"), F.sum("rows").alias("all_rows"))
    t, u = counted.alias("t"), things.alias("u")
    same = (F.col("t.column_name") == F.col("u.column_name")) & F.col("t.uf").eqNullSafe(F.col("u.uf")) & (F.col("t.form") == F.col("u.form"))
    return t.join(u, same).select("t.column_name", "t.uf", "t.text", "t.rows", "u.usual", "u.all_rows")
