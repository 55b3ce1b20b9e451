"""Column sets, schemas and fixed values of the accident warehouse.

Column names keep the Portuguese names of the federal-highway accident files,
because they are both the input and the output contract of every layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 business columns of a yearly accident file, in file order, with what each holds.
# Decimals also have their stored precision and scale.
ACCIDENT_COLUMNS = {
    "data_inversa": "date", "dia_semana": "text", "horario": "time", "uf": "text", "br": "text",
    "km": (10, 3), "municipio": "text", "causa_acidente": "text", "tipo_acidente": "text",
    "classificacao_acidente": "text", "fase_dia": "text", "sentido_via": "text",
    "condicao_metereologica": "text", "tipo_pista": "text", "tracado_via": "text", "uso_solo": "text",
    "pessoas": "count", "mortos": "count", "feridos_graves": "count", "feridos_leves": "count",
    "ilesos": "count", "ignorados": "count", "feridos": "count", "veiculos": "count",
    "latitude": (12, 8), "longitude": (12, 8), "regional": "text", "delegacia": "text", "uop": "text",
}


def columns_of(kind: str) -> list[str]:
    """Accident columns that hold dates, times, text or counts."""
    return [name for name, held in ACCIDENT_COLUMNS.items() if held == kind]


EXPECTED_COLUMNS = list(ACCIDENT_COLUMNS)
COUNT_COLUMNS = columns_of("count")
TEXT_COLUMNS = columns_of("text")
DECIMAL_COLUMNS = {name: held for name, held in ACCIDENT_COLUMNS.items() if isinstance(held, tuple)}

# Raw value columns of a landed row: the source's accident number plus the 29.
RAW_VALUE_COLUMNS = ["id"] + EXPECTED_COLUMNS

# Road-condition columns, in the order of the condition dimension.
CONDITION_COLUMNS = [
    "fase_dia", "condicao_metereologica", "tipo_pista",
    "tracado_via", "uso_solo", "sentido_via",
]

# Location natural key and the attributes carried from a member's first row.
LOCATION_KEY = ["uf", "municipio", "br", "km"]
LOCATION_ATTRIBUTES = ["regional", "delegacia", "uop", "latitude", "longitude"]

# Additive measures carried into the fact.
FACT_MEASURES = ["pessoas", "mortos", "feridos_graves", "feridos_leves", "ilesos", "veiculos"]

# Columns of an accident detail row.
DETAIL_COLUMNS = [
    "sk_acidente", "data_completa", "ano", "uf", "municipio", "br", "km",
    "causa_acidente", "tipo_acidente", "classificacao",
    "mortos", "feridos_graves", "feridos_leves", "veiculos",
]

# Missing-value tokens of the usual CSV reader defaults; an exact match,
# before any trimming, means null.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Placeholders that mean "no value" once a text has been stripped.
PLACEHOLDER_TOKENS = ["", "nan", "None"]

# Accepted date layouts, tried in this order.
DATE_FORMATS = ["yyyy-M-d", "yyyy-M-d H:m:s", "d/M/yyyy"]

# Value that replaces a missing road condition in the gold layer.
UNKNOWN = "Ignorado"

# Records per queue message.
MESSAGE_SIZE = 500

# Upper bounds, in seconds, of the stage-duration histogram buckets.
DURATION_BUCKETS = [1, 5, 10, 30, 60, 120, 300, 600]

# Stages of a load run, in order.
STAGES = ["ingestion", "transform", "load", "quality"]


_TYPES = {"date": T.DateType(), "time": T.StringType(), "text": T.StringType(), "count": T.IntegerType()}


def _silver_type(name: str) -> T.DataType:
    held = ACCIDENT_COLUMNS[name]
    return T.DecimalType(*held) if isinstance(held, tuple) else _TYPES[held]


SILVER_TYPED = T.StructType([T.StructField(c, _silver_type(c)) for c in EXPECTED_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + list(SILVER_TYPED.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

BRONZE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("rejected_at", T.TimestampType()),
    T.StructField("message_id", T.LongType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
])

DIM_TIME_SCHEMA = T.StructType([
    T.StructField("sk_tempo", T.LongType()),
    T.StructField("data_completa", T.DateType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("nome_mes", T.StringType()),
    T.StructField("semana_ano", T.IntegerType()),
    T.StructField("dia_mes", T.IntegerType()),
    T.StructField("dia_semana_num", T.IntegerType()),
    T.StructField("dia_semana_nome", T.StringType()),
    T.StructField("fim_de_semana", T.BooleanType()),
])

DIM_LOCATION_SCHEMA = T.StructType(
    [T.StructField("sk_localizacao", T.LongType())]
    + [T.StructField(c, _silver_type(c)) for c in LOCATION_KEY + LOCATION_ATTRIBUTES]
)

DIM_CAUSE_SCHEMA = T.StructType([
    T.StructField("sk_causa", T.LongType()),
    T.StructField("causa_acidente", T.StringType()),
    T.StructField("categoria_causa", T.StringType()),
])

DIM_TYPE_SCHEMA = T.StructType([
    T.StructField("sk_tipo", T.LongType()),
    T.StructField("tipo_acidente", T.StringType()),
    T.StructField("classificacao", T.StringType()),
])

DIM_CONDITION_SCHEMA = T.StructType(
    [T.StructField("sk_condicao", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CONDITION_COLUMNS]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("sk_acidente", T.LongType()),
        T.StructField("sk_tempo", T.LongType()),
        T.StructField("sk_localizacao", T.LongType()),
        T.StructField("sk_causa", T.LongType()),
        T.StructField("sk_tipo", T.LongType()),
        T.StructField("sk_condicao", T.LongType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FACT_MEASURES]
    + [
        T.StructField("horario", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SUMMARY_STATE_YEAR_SCHEMA = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("uf", T.StringType()),
    T.StructField("total_acidentes", T.LongType()),
    T.StructField("total_mortos", T.LongType()),
    T.StructField("total_feridos_graves", T.LongType()),
    T.StructField("total_feridos_leves", T.LongType()),
    T.StructField("total_veiculos", T.LongType()),
    T.StructField("media_mortos_por_acidente", T.DecimalType(18, 4)),
])

SUMMARY_CAUSE_YEAR_SCHEMA = T.StructType([
    T.StructField("ano", T.IntegerType()),
    T.StructField("causa_acidente", T.StringType()),
    T.StructField("categoria_causa", T.StringType()),
    T.StructField("total_acidentes", T.LongType()),
    T.StructField("total_mortos", T.LongType()),
])
