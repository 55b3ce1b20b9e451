"""The five dimensions of the accident star, driven by one spec each.

Every dimension is built the same way: take its natural key (and attributes)
from silver rows, keep one candidate per natural key with the attributes of
its lowest-id row, drop the keys already stored (null-safe), and number the
new members densely in order of that lowest id, above the stored maximum.
The aggregation is partial before the shuffle, so a key that holds a large
share of all rows (a hot road stretch) collapses map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import calendar_attributes
from roadstar.model import CONDITION_COLUMNS, LOCATION_ATTRIBUTES, LOCATION_KEY
from roadstar.operators.cleaning import fill_unknown
from roadstar.operators.keys import assign_dense_keys, insert_if_absent


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    natural_key: list[str]
    attributes: list[str] = field(default_factory=list)
    # Silver rows -> rows carrying id, natural key and attribute columns.
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    # Rows that may create a member.
    member_filter: Callable[[], Column] | None = None
    # Columns derived from the natural key after numbering.
    derived: Callable[[], list[Column]] = lambda: []


def _time_rows(silver: DataFrame) -> DataFrame:
    return silver.select("id", F.col("data_inversa").alias("data_completa"))


def _condition_rows(silver: DataFrame) -> DataFrame:
    return fill_unknown(silver.select("id", *CONDITION_COLUMNS))


DIM_TIME = DimensionSpec(
    table="dim_tempo",
    key="sk_tempo",
    natural_key=["data_completa"],
    prepare=_time_rows,
    member_filter=lambda: F.col("data_completa").isNotNull(),
    derived=lambda: calendar_attributes("data_completa"),
)

DIM_LOCATION = DimensionSpec(
    table="dim_localizacao",
    key="sk_localizacao",
    natural_key=LOCATION_KEY,
    attributes=LOCATION_ATTRIBUTES,
    prepare=lambda s: s.select("id", *LOCATION_KEY, *LOCATION_ATTRIBUTES),
    member_filter=lambda: F.col("uf").isNotNull(),
)

DIM_CAUSE = DimensionSpec(
    table="dim_causa",
    key="sk_causa",
    natural_key=["causa_acidente"],
    prepare=lambda s: s.select("id", "causa_acidente"),
    member_filter=lambda: F.col("causa_acidente").isNotNull(),
    derived=lambda: [F.lit(None).cast("string").alias("categoria_causa")],
)

DIM_TYPE = DimensionSpec(
    table="dim_tipo_acidente",
    key="sk_tipo",
    natural_key=["tipo_acidente"],
    prepare=lambda s: s.select("id", "tipo_acidente"),
    member_filter=lambda: F.col("tipo_acidente").isNotNull(),
    derived=lambda: [F.lit(None).cast("string").alias("classificacao")],
)

DIM_CONDITION = DimensionSpec(
    table="dim_condicao",
    key="sk_condicao",
    natural_key=CONDITION_COLUMNS,
    prepare=_condition_rows,
)

DIMENSIONS = [DIM_TIME, DIM_LOCATION, DIM_CAUSE, DIM_TYPE, DIM_CONDITION]


def member_candidates(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per natural key: its lowest silver id and that row's attributes."""
    rows = spec.prepare(silver)
    if spec.member_filter is not None:
        rows = rows.where(spec.member_filter())
    aggs = [F.min("id").alias("first_id")]
    if spec.attributes:
        first = F.min_by(F.struct(*spec.attributes), F.col("id"))
        aggs.append(first.alias("_first"))
    grouped = rows.groupBy(*spec.natural_key).agg(*aggs)
    if spec.attributes:
        # Always true. A plan that only counts members then asks for the attributes
        # too, so that it shares the shuffle of the plan that numbers them.
        grouped = grouped.where(F.col("_first").isNotNull())
    cols = [*spec.natural_key, "first_id"] + [F.col(f"_first.{a}").alias(a) for a in spec.attributes]
    return grouped.select(*cols)


def new_members(
    silver: DataFrame, existing: DataFrame | None, spec: DimensionSpec, base: int | Column = 0
) -> DataFrame:
    """Members of ``silver`` absent from ``existing``, numbered above ``base``.

    Keys follow each member's lowest silver id. The result has the columns of
    the stored dimension plus ``first_id``.
    """
    fresh = member_candidates(silver, spec)
    if existing is not None:
        fresh = insert_if_absent(fresh, existing, spec.natural_key)
    keyed = assign_dense_keys(fresh, ["first_id"], spec.key, base)
    return keyed.select(spec.key, *spec.natural_key, *spec.derived(), *spec.attributes, "first_id")


def build_dimension(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension built from scratch over ``silver``."""
    return new_members(silver, None, spec).drop("first_id")
