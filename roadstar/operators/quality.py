"""Integrity checks of the loaded star: foreign keys and unique keys.

Each check is one aggregate or anti-join per table; only the small result
table is returned, with no rows collected in the job itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.warehouse import Warehouse

# (fact column, parent table, parent key column)
FOREIGN_KEYS = [
    ("sk_tempo", "dim_tempo", "sk_tempo"),
    ("sk_localizacao", "dim_localizacao", "sk_localizacao"),
    ("sk_causa", "dim_causa", "sk_causa"),
    ("sk_tipo", "dim_tipo_acidente", "sk_tipo"),
    ("sk_condicao", "dim_condicao", "sk_condicao"),
    ("source_id", "silver", "id"),
]

# (table, key columns, columns that must not be null)
UNIQUE_KEYS = [
    ("dim_tempo", ["sk_tempo"], ["sk_tempo"]),
    ("dim_tempo", ["data_completa"], ["data_completa"]),
    ("dim_localizacao", ["sk_localizacao"], ["sk_localizacao"]),
    ("dim_localizacao", ["uf", "municipio", "br", "km"], []),
    ("dim_causa", ["sk_causa"], ["sk_causa"]),
    ("dim_causa", ["causa_acidente"], []),
    ("dim_tipo_acidente", ["sk_tipo"], ["sk_tipo"]),
    ("dim_tipo_acidente", ["tipo_acidente"], []),
    ("dim_condicao", ["sk_condicao"], ["sk_condicao"]),
    ("fato_acidente", ["sk_acidente"], ["sk_acidente"]),
    ("fato_acidente", ["source_id"], []),
    ("mv_resumo_uf_ano", ["ano", "uf"], []),
    ("mv_top_causas", ["ano", "causa_acidente"], []),
]


def foreign_key_violations(wh: Warehouse) -> DataFrame:
    """Per reference, fact rows whose non-null key has no parent row."""
    fact = wh.read("fato_acidente")
    parts = []
    for col, parent, parent_key in FOREIGN_KEYS:
        keys = wh.read(parent).select(F.col(parent_key).alias("_parent"))
        orphans = fact.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent"), "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(col).alias("key_column"),
                F.lit("silver" if parent == "silver" else parent).alias("parent_table"),
                F.col("violations").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unique_key_violations(wh: Warehouse) -> DataFrame:
    """Per table and key, repeated key values (nulls equal) and null keys.

    One grouping by the key gives both counts: groups of more than one row
    are repeated keys, and the required columns are part of the key, so the
    rows with a null there are summed per group.
    """
    parts = []
    for table, keys, required in UNIQUE_KEYS:
        nulls = F.lit(False)
        for c in required:
            nulls = nulls | F.col(c).isNull()
        grouped = wh.read(table).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(nulls).alias("nulls")
        )
        parts.append(
            grouped.agg(
                F.count_if(F.col("n") > 1).alias("duplicate_keys"), F.sum("nulls").alias("null_keys")
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("long").alias("duplicate_keys"),
                F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
