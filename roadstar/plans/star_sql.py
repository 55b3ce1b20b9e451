"""Reference SQL (DuckDB dialect) for the star loaded from silver.

A full load over silver, restated in plain SQL: dimensions numbered by each
member's lowest silver id, the fact numbered by silver id, and the two
summaries. Tests run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from roadstar.model import CONDITION_COLUMNS
from roadstar.plans.silver_sql import SILVER_SQL

_COND_FILLED = ", ".join(f"coalesce({c}, 'Ignorado') AS {c}" for c in CONDITION_COLUMNS)
_COND_MATCH = " AND ".join(f"coalesce(s.{c}, 'Ignorado') = d.{c}" for c in CONDITION_COLUMNS)

# Time dimension: one member per silver date.
DIM_TIME_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT row_number() OVER (ORDER BY first_id)::BIGINT AS sk_tempo, d AS data_completa,
       year(d)::INT AS ano, quarter(d)::INT AS trimestre, month(d)::INT AS mes, monthname(d) AS nome_mes,
       week(d)::INT AS semana_ano, day(d)::INT AS dia_mes, (isodow(d) - 1)::INT AS dia_semana_num,
       dayname(d) AS dia_semana_nome, isodow(d) >= 6 AS fim_de_semana
FROM (SELECT data_inversa AS d, min(id) AS first_id FROM silver GROUP BY data_inversa)
"""

# Cause dimension: one member per distinct non-null cause.
DIM_CAUSE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT row_number() OVER (ORDER BY first_id)::BIGINT AS sk_causa, causa_acidente,
       NULL::VARCHAR AS categoria_causa
FROM (SELECT causa_acidente, min(id) AS first_id FROM silver WHERE causa_acidente IS NOT NULL
      GROUP BY causa_acidente)
"""

# Accident-type dimension: one member per distinct non-null type.
DIM_TYPE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT row_number() OVER (ORDER BY first_id)::BIGINT AS sk_tipo, tipo_acidente,
       NULL::VARCHAR AS classificacao
FROM (SELECT tipo_acidente, min(id) AS first_id FROM silver WHERE tipo_acidente IS NOT NULL
      GROUP BY tipo_acidente)
"""

# Location dimension: attributes from each member's lowest-id row.
DIM_LOCATION_SQL = f"""
WITH silver AS ({SILVER_SQL}),
firsts AS (SELECT min(id) AS first_id FROM silver WHERE uf IS NOT NULL GROUP BY uf, municipio, br, km)
SELECT row_number() OVER (ORDER BY s.id)::BIGINT AS sk_localizacao, s.uf, s.municipio, s.br, s.km,
       s.regional, s.delegacia, s.uop, s.latitude, s.longitude
FROM firsts f JOIN silver s ON s.id = f.first_id
"""

# Condition dimension: one member per filled combination.
DIM_CONDITION_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT row_number() OVER (ORDER BY first_id)::BIGINT AS sk_condicao, {", ".join(CONDITION_COLUMNS)}
FROM (SELECT {", ".join(CONDITION_COLUMNS)}, min(id) AS first_id
      FROM (SELECT id, {_COND_FILLED} FROM silver) GROUP BY ALL)
"""

# Every silver row with its five keys (null where unmatched).
KEYED_SILVER_SQL = f"""
WITH silver AS ({SILVER_SQL}),
dt AS ({DIM_TIME_SQL}), dc AS ({DIM_CAUSE_SQL}), dk AS ({DIM_TYPE_SQL}),
dl AS ({DIM_LOCATION_SQL}), dd AS ({DIM_CONDITION_SQL})
SELECT s.*, dt.sk_tempo, dc.sk_causa, dk.sk_tipo, dl.sk_localizacao, d.sk_condicao
FROM silver s
LEFT JOIN dt ON s.data_inversa = dt.data_completa
LEFT JOIN dc ON s.causa_acidente = dc.causa_acidente
LEFT JOIN dk ON s.tipo_acidente = dk.tipo_acidente
LEFT JOIN dl ON s.uf IS NOT DISTINCT FROM dl.uf AND s.municipio IS NOT DISTINCT FROM dl.municipio
            AND s.br IS NOT DISTINCT FROM dl.br AND s.km IS NOT DISTINCT FROM dl.km
LEFT JOIN dd d ON {_COND_MATCH}
"""

# Fact-shaped rows: keyed silver rows with a time and a location key.
PROJECT_FACT_SQL = f"""
SELECT sk_tempo, sk_localizacao, sk_causa, sk_tipo, sk_condicao, pessoas, mortos, feridos_graves,
       feridos_leves, ilesos, veiculos, horario, id AS source_id
FROM ({KEYED_SILVER_SQL}) k WHERE sk_tempo IS NOT NULL AND sk_localizacao IS NOT NULL
"""

# The fact after a full load, without the load time.
FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY source_id)::BIGINT AS sk_acidente, *
FROM ({PROJECT_FACT_SQL}) f
"""

# Per silver row: time, cause and type keys.
LOOKUP_KEYS_SQL = f"SELECT source_file, source_row, sk_tempo, sk_causa, sk_tipo FROM ({KEYED_SILVER_SQL}) k"

# Per silver row: location key.
LOOKUP_LOCATION_SQL = f"SELECT source_file, source_row, sk_localizacao FROM ({KEYED_SILVER_SQL}) k"

# Per silver row: condition key.
LOOKUP_CONDITION_SQL = f"SELECT source_file, source_row, sk_condicao FROM ({KEYED_SILVER_SQL}) k"

# Per silver row: normalized location key.
LOCATION_KEY_SQL = f"SELECT source_file, source_row, uf, municipio, br, km FROM ({SILVER_SQL}) s"

# Per silver row: the six conditions, nulls read as 'Ignorado'.
FILL_UNKNOWN_SQL = f"SELECT source_file, source_row, {_COND_FILLED} FROM ({SILVER_SQL}) s"

# Accident detail rows.
INCIDENT_DETAILS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
f AS ({FACT_SQL}), dt AS ({DIM_TIME_SQL}), dc AS ({DIM_CAUSE_SQL}), dk AS ({DIM_TYPE_SQL}),
dl AS ({DIM_LOCATION_SQL})
SELECT f.sk_acidente, dt.data_completa, dt.ano, dl.uf, dl.municipio, dl.br, dl.km, dc.causa_acidente,
       dk.tipo_acidente, dk.classificacao, f.mortos, f.feridos_graves, f.feridos_leves, f.veiculos
FROM f JOIN dt ON f.sk_tempo = dt.sk_tempo JOIN dl ON f.sk_localizacao = dl.sk_localizacao
LEFT JOIN dc ON f.sk_causa = dc.sk_causa LEFT JOIN dk ON f.sk_tipo = dk.sk_tipo
"""

# State-by-year summary with the mean deaths rounded half up to 4 places.
SUMMARY_STATE_YEAR_SQL = f"""
SELECT ano, uf, count(*)::BIGINT AS total_acidentes, sum(mortos)::BIGINT AS total_mortos,
       sum(feridos_graves)::BIGINT AS total_feridos_graves, sum(feridos_leves)::BIGINT AS total_feridos_leves,
       sum(veiculos)::BIGINT AS total_veiculos,
       (sign(sum(mortos)) * ((20000 * abs(sum(mortos)) + count(*)) // (2 * count(*))))::DECIMAL(18,0)
           * 0.0001::DECIMAL(5,4) AS media_mortos_por_acidente
FROM ({INCIDENT_DETAILS_SQL}) d GROUP BY ano, uf
"""

# Cause-by-year summary; facts with no cause are left out.
SUMMARY_CAUSE_YEAR_SQL = f"""
SELECT ano, causa_acidente, NULL::VARCHAR AS categoria_causa, count(*)::BIGINT AS total_acidentes,
       sum(mortos)::BIGINT AS total_mortos
FROM ({INCIDENT_DETAILS_SQL}) d WHERE causa_acidente IS NOT NULL GROUP BY ano, causa_acidente
"""

# The state-by-year report of 2022, numbered.
REPORT_STATE_YEAR_SQL = f"""
SELECT row_number() OVER (ORDER BY ano, total_acidentes DESC, uf)::INT AS position, *
FROM ({SUMMARY_STATE_YEAR_SQL}) s WHERE ano = 2022
"""

# The summary rows of 2021.
FILTER_YEAR_SQL = f"SELECT * FROM ({SUMMARY_STATE_YEAR_SQL}) s WHERE ano = 2021"

# The ten (year, cause) pairs with the most accidents.
TOP_CAUSES_SQL = f"""
SELECT row_number() OVER (ORDER BY total_acidentes DESC, ano, causa_acidente)::INT AS position, *
FROM ({SUMMARY_CAUSE_YEAR_SQL}) s ORDER BY position LIMIT 10
"""

# Paraná detail rows.
FILTER_STATE_SQL = f"SELECT * FROM ({INCIDENT_DETAILS_SQL}) d WHERE uf = 'PR'"

# One Paraná page after key 1000, limit 500, with the next cursor.
PAGE_KEYSET_SQL = f"""
WITH page AS (SELECT * FROM ({INCIDENT_DETAILS_SQL}) d WHERE uf = 'PR' AND sk_acidente > 1000
              ORDER BY sk_acidente LIMIT 500)
SELECT *, CASE WHEN (SELECT count(*) FROM page) = 500 THEN (SELECT max(sk_acidente) FROM page) END::BIGINT
       AS next_cursor
FROM page
"""

# Detail rows 1001 to 1500 in key order.
PAGE_OFFSET_SQL = f"SELECT * FROM ({INCIDENT_DETAILS_SQL}) d ORDER BY sk_acidente LIMIT 500 OFFSET 1000"

# Accidents, deaths, injured and vehicles per calendar month.
MONTHLY_TREND_SQL = f"""
WITH silver AS ({SILVER_SQL}), f AS ({FACT_SQL}), dt AS ({DIM_TIME_SQL})
SELECT dt.ano, dt.mes, dt.nome_mes, count(*)::BIGINT AS accidents, sum(f.mortos)::BIGINT AS deaths,
       sum(f.feridos_graves + f.feridos_leves)::BIGINT AS injured, sum(f.veiculos)::BIGINT AS vehicles
FROM f JOIN dt ON f.sk_tempo = dt.sk_tempo GROUP BY dt.ano, dt.mes, dt.nome_mes
"""

# The star's tables as CTEs, for checks over all of them.
_STAR_CTES = f"""
silver AS ({SILVER_SQL}), fato_acidente AS ({FACT_SQL}), dim_tempo AS ({DIM_TIME_SQL}),
dim_localizacao AS ({DIM_LOCATION_SQL}), dim_causa AS ({DIM_CAUSE_SQL}), dim_tipo_acidente AS ({DIM_TYPE_SQL}),
dim_condicao AS ({DIM_CONDITION_SQL}), mv_resumo_uf_ano AS ({SUMMARY_STATE_YEAR_SQL}),
mv_top_causas AS ({SUMMARY_CAUSE_YEAR_SQL})
"""


def _foreign_key_sql() -> str:
    from roadstar.operators.quality import FOREIGN_KEYS

    parts = [
        f"SELECT '{col}' AS key_column, '{parent}' AS parent_table, count(*)::BIGINT AS violations "
        f"FROM fato_acidente f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {key} FROM {parent})"
        for col, parent, key in FOREIGN_KEYS
    ]
    return f"WITH {_STAR_CTES} " + " UNION ALL ".join(parts)


def _unique_key_sql() -> str:
    from roadstar.operators.quality import UNIQUE_KEYS

    parts = []
    for table, keys, required in UNIQUE_KEYS:
        nulls = " OR ".join(f"{c} IS NULL" for c in required) or "false"
        parts.append(
            f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"(SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {', '.join(keys)} HAVING count(*) > 1))::BIGINT "
            f"AS duplicate_keys, (SELECT count(*) FROM {table} WHERE {nulls})::BIGINT AS null_keys"
        )
    return f"WITH {_STAR_CTES} " + " UNION ALL ".join(parts)


# Fact keys with no parent row, per reference.
CHECK_FOREIGN_KEYS_SQL = _foreign_key_sql()

# Repeated and null keys per table and key.
CHECK_UNIQUE_KEYS_SQL = _unique_key_sql()
