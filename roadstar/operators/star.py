"""Key lookups, fact rows, summaries and accident details over the star.

Dimensions are broadcast only if the files of the stored table are small
(``broadcast_if_small``); otherwise the join shuffles on the key and adaptive
execution splits a skewed key such as the hot road stretch. Summaries are sums,
so those of new facts are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import round_half_up_ratio
from roadstar.model import CONDITION_COLUMNS, DETAIL_COLUMNS, FACT_MEASURES, LOCATION_KEY, UNKNOWN
from roadstar.operators.keys import null_safe_condition

# Largest stored table, in bytes, that is shipped whole to every task.
BROADCAST_MAX_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a stored table for broadcast only if its files are small enough.

    Rows may carry kilobytes of free text, so their number proves nothing.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= max_bytes else df


def lookup_keys(silver: DataFrame, dim_time: DataFrame, dim_cause: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Add ``sk_tempo``, ``sk_causa`` and ``sk_tipo``; no match gives null."""
    t = dim_time.select("sk_tempo", F.col("data_completa").alias("_date"))
    c = dim_cause.select("sk_causa", F.col("causa_acidente").alias("_cause"))
    k = dim_type.select("sk_tipo", F.col("tipo_acidente").alias("_type"))
    out = silver.join(t, silver["data_inversa"] == t["_date"], "left").drop("_date")
    out = out.join(c, out["causa_acidente"] == c["_cause"], "left").drop("_cause")
    out = out.join(k, out["tipo_acidente"] == k["_type"], "left").drop("_type")
    return out


def lookup_location(silver: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Add ``sk_localizacao``: a null-safe match on (uf, municipio, br, km).

    Rows with a null ``uf`` get a null key, as no member has a null state.
    """
    names = [f"_l_{c}" for c in LOCATION_KEY]
    d = dim_location.select("sk_localizacao", *[F.col(c).alias(n) for c, n in zip(LOCATION_KEY, names)])
    return silver.join(d, null_safe_condition(silver, d, LOCATION_KEY, names), "left").drop(*names)


def lookup_condition(silver: DataFrame, dim_condition: DataFrame) -> DataFrame:
    """Add ``sk_condicao``: a match on the six conditions, nulls read as 'Ignorado'."""
    d = dim_condition.select("sk_condicao", *[F.col(c).alias(f"_d_{c}") for c in CONDITION_COLUMNS])
    cond = None
    for c in CONDITION_COLUMNS:
        term = F.coalesce(silver[c], F.lit(UNKNOWN)) == d[f"_d_{c}"]
        cond = term if cond is None else cond & term
    return silver.join(d, cond, "left").drop(*[f"_d_{c}" for c in CONDITION_COLUMNS])


def attach_keys(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """All five surrogate keys on each silver row.

    Places are as many as accidents almost, so their join moves the rows. It
    comes last, when keys have taken the place of all other texts.
    """
    out = lookup_keys(silver, dims["dim_tempo"], dims["dim_causa"], dims["dim_tipo_acidente"])
    out = lookup_condition(out, dims["dim_condicao"])
    return lookup_location(out, dims["dim_localizacao"])


def project_fact(keyed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fact-shaped rows for silver rows with a time and a location key, after the columns in ``keep``."""
    return keyed.where(F.col("sk_tempo").isNotNull() & F.col("sk_localizacao").isNotNull()).select(
        *(keep or []), "sk_tempo", "sk_localizacao", "sk_causa", "sk_tipo", "sk_condicao",
        *FACT_MEASURES, "horario", F.col("id").alias("source_id"),
    )


STATE_TOTALS = ["total_acidentes", "total_mortos", "total_feridos_graves", "total_feridos_leves", "total_veiculos"]
CAUSE_TOTALS = STATE_TOTALS[:2]


def _totals(names: list[str]) -> list[Column]:
    """Number of facts, then the sums of the measures that the other totals are named after."""
    sums = [F.sum(n.removeprefix("total_")) for n in names[1:]]
    return [F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in zip(names, [F.count(F.lit(1)), *sums])]


def _with_mean(totals: DataFrame) -> DataFrame:
    mean = round_half_up_ratio(F.col("total_mortos"), F.col("total_acidentes"))
    return totals.withColumn("media_mortos_por_acidente", mean)


def summary_state_year(fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Accidents, deaths, injuries and vehicles by (ano, uf), with mean deaths.

    The dimensions are joined first, so that each task sends one row per year
    and state.
    """
    t = broadcast_if_small(dim_time.select("sk_tempo", F.col("ano").cast("int").alias("ano")))
    place = broadcast_if_small(dim_location.select("sk_localizacao", "uf"))
    joined = fact.join(t, "sk_tempo").join(place, "sk_localizacao")
    return _with_mean(joined.groupBy("ano", "uf").agg(*_totals(STATE_TOTALS)))


def summary_cause_year(fact: DataFrame, dim_time: DataFrame, dim_cause: DataFrame) -> DataFrame:
    """Accidents and deaths by (ano, cause); facts with no cause are left out."""
    t = broadcast_if_small(dim_time.select("sk_tempo", F.col("ano").cast("int").alias("ano")))
    partial = fact.where(F.col("sk_causa").isNotNull()).join(t, "sk_tempo").groupBy("ano", "sk_causa").agg(*_totals(CAUSE_TOTALS))
    named = partial.join(dim_cause.select("sk_causa", "causa_acidente", "categoria_causa"), "sk_causa")
    return named.select("ano", "causa_acidente", "categoria_causa", *CAUSE_TOTALS)


def merge_summaries(stored: DataFrame, added: DataFrame) -> DataFrame:
    """One summary of the facts that two summaries of the same kind count."""
    totals = [c for c in STATE_TOTALS if c in stored.columns]
    keys = [c for c in stored.columns if c not in [*totals, "media_mortos_por_acidente"]]
    merged = stored.unionByName(added).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])
    return _with_mean(merged) if "media_mortos_por_acidente" in stored.columns else merged


def incident_details(
    fact: DataFrame,
    dim_time: DataFrame,
    dim_location: DataFrame,
    dim_cause: DataFrame,
    dim_type: DataFrame,
    page: bool = False,
) -> DataFrame:
    """One detail row per fact with a time and a location member.

    Cause and type are matched where present, so no fact is lost or repeated
    for a missing cause or type. A ``page`` of facts is small, so it is sent to
    the places instead of moving these.
    """
    f = fact.select("sk_acidente", "sk_tempo", "sk_localizacao", "sk_causa", "sk_tipo",
                    "mortos", "feridos_graves", "feridos_leves", "veiculos")
    t = dim_time.select("sk_tempo", "data_completa", "ano")
    loc = dim_location.select("sk_localizacao", *LOCATION_KEY)
    c = dim_cause.select("sk_causa", "causa_acidente")
    k = dim_type.select("sk_tipo", "tipo_acidente", "classificacao")
    dated = f.join(t, "sk_tempo", "inner")
    out = (
        (F.broadcast(dated) if page else dated)
        .join(loc, "sk_localizacao", "inner")
        .join(c, "sk_causa", "left")
        .join(k, "sk_tipo", "left")
    )
    return out.select(*DETAIL_COLUMNS)


__all__ = [
    "attach_keys",
    "broadcast_if_small",
    "incident_details",
    "lookup_condition",
    "lookup_keys",
    "lookup_location",
    "merge_summaries",
    "project_fact",
    "summary_cause_year",
    "summary_state_year",
]


def monthly_trend(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Accidents, deaths, injured and vehicles per calendar month.

    The fact is reduced to one row per date key before the time dimension is
    joined, so the shuffle carries at most one row per day.
    """
    partial = fact.groupBy("sk_tempo").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("mortos").alias("mortos"),
        F.sum(F.col("feridos_graves") + F.col("feridos_leves")).alias("feridos"),
        F.sum("veiculos").alias("veiculos"),
    )
    t = broadcast_if_small(dim_time.select("sk_tempo", "ano", "mes", "nome_mes"))
    grouped = partial.join(t, "sk_tempo", "inner").groupBy("ano", "mes", "nome_mes").agg(
        F.sum("n").alias("accidents"),
        F.sum("mortos").alias("deaths"),
        F.sum("feridos").alias("injured"),
        F.sum("veiculos").alias("vehicles"),
    )
    return grouped.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"), "nome_mes",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["accidents", "deaths", "injured", "vehicles"]],
    )
