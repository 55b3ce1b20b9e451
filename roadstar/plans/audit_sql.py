"""Reference SQL (DuckDB dialect) for headers, audits, run metrics and analyses.

Each statement restates one job over the landed tables, registered as views
under their own names; tests run them in DuckDB and compare with the jobs.
"""

from __future__ import annotations

from roadstar.functions.text import WHITE_SPACE_CLASS
from roadstar.model import DURATION_BUCKETS, RAW_VALUE_COLUMNS
from roadstar.operators.circumstances import CIRCUMSTANCES
from roadstar.plans.silver_sql import CLEANED_POSITIONS_SQL, POSITIONS_SQL, SILVER_SQL
from roadstar.plans.star_sql import FACT_SQL

_WS = f"'^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$'"


def _round4(num: str, den: str) -> str:
    """Exact half-up rounding of num / den to 4 places, as decimal(18,4)."""
    return (
        f"(sign({num}) * ((20000 * abs({num}) + {den}) // (2 * {den})))::DECIMAL(18,0) "
        f"* 0.0001::DECIMAL(5,4)"
    )


# Each header position with its normalized column name.
NORMALIZE_NAMES_SQL = f"""
SELECT source_file, pos::INT AS position, raw_name,
       replace(regexp_replace(lower(raw_name), {_WS}, '', 'g'), ' ', '_') AS column_name
FROM (SELECT source_file, unnest(string_split(header, ';')) AS raw_name,
             unnest(range(1, len(string_split(header, ';')) + 1)) AS pos
      FROM source_files WHERE header IS NOT NULL)
"""

# The first 1000 positions of each file, ranked.
HEAD_PER_FILE_SQL = """
SELECT source_file, source_row, rank::INT AS rank FROM (
  SELECT source_file, source_row, row_number() OVER (PARTITION BY source_file ORDER BY source_row) AS rank
  FROM (SELECT DISTINCT source_file, source_row FROM accident_rows))
WHERE rank <= 1000
"""

# Surrogate keys for two arrivals split at 2021-01-01 UTC.
ASSIGN_KEYS_SQL = f"""
SELECT source_file, source_row, run,
       row_number() OVER (ORDER BY run, source_file, source_row)::BIGINT AS sk
FROM (SELECT source_file, source_row,
             CASE WHEN ingested_at < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 1 ELSE 2 END::INT AS run
      FROM ({POSITIONS_SQL}) p)
"""

# Messages delivered more than once.
MESSAGE_REDELIVERY_AUDIT_SQL = """
SELECT message_id, count(*)::BIGINT AS deliveries, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at, count(DISTINCT body) = 1 AS same_body
FROM queue_messages GROUP BY message_id HAVING count(*) > 1
"""

# Rejects by stage and type, plus a total per stage.
ERROR_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reject_log)
SELECT stage, error_type, count(*)::BIGINT AS errors FROM r GROUP BY stage, error_type
UNION ALL
SELECT stage, NULL, count(*)::BIGINT FROM r GROUP BY stage
"""

# Cumulative duration histogram per stage.
STAGE_DURATIONS_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM run_log WHERE duration_s IS NOT NULL) "
    "SELECT stage, count(*)::BIGINT AS n, sum(duration_s) AS sum_s, "
    + ", ".join(f"count(*) FILTER (WHERE duration_s <= {b})::BIGINT AS le_{b}" for b in DURATION_BUCKETS)
    + ", count(*)::BIGINT AS le_inf FROM r GROUP BY stage"
)

# Latest successful finish of each stage.
LAST_SUCCESS_SQL = "SELECT stage, max(finished_at) AS last_success FROM run_log WHERE ok GROUP BY stage"

# The 50 deadliest 10-km stretches.
CRITICAL_STRETCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY deaths DESC, accidents DESC, uf, br, segment_km)::INT AS position, *
FROM (SELECT uf, br, (floor(km / 10) * 10)::INT AS segment_km, count(*)::BIGINT AS accidents,
             sum(mortos)::BIGINT AS deaths, count(*) FILTER (WHERE mortos > 0)::BIGINT AS fatal_accidents
      FROM ({SILVER_SQL}) s WHERE uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL
      GROUP BY ALL)
ORDER BY position LIMIT 50
"""

_STRETCHES = f"""
SELECT *, (floor(km / 10) * 10)::INT AS segment_km FROM ({SILVER_SQL}) s
WHERE uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL
"""

# Accidents and deaths by stretch and hour, with each stretch's place among the deadliest.
STRETCH_HOURS_SQL = f"""
WITH stretches AS ({_STRETCHES}), places AS (
    SELECT uf, br, segment_km, row_number() OVER (ORDER BY sum(mortos) DESC, count(*) DESC, uf, br, segment_km)::INT AS stretch_position
    FROM stretches GROUP BY uf, br, segment_km)
SELECT stretch_position, uf, br, segment_km, substr(horario, 1, 2)::INT AS hour, count(*)::BIGINT AS accidents, sum(mortos)::BIGINT AS deaths
FROM stretches JOIN places USING (uf, br, segment_km) WHERE horario IS NOT NULL GROUP BY ALL
"""

# Every stretch year by year; years without accidents are filled with 0 to compare with.
STRETCH_YEARS_SQL = f"""
WITH stretches AS (SELECT *, year(data_inversa)::INT AS ano FROM ({_STRETCHES})),
years AS (SELECT uf, br, segment_km, ano, count(*)::BIGINT AS accidents, sum(mortos)::BIGINT AS deaths FROM stretches GROUP BY ALL),
causes AS (
    SELECT uf, br, segment_km, ano, causa_acidente, count(*)::BIGINT AS n,
           row_number() OVER (PARTITION BY uf, br, segment_km, ano ORDER BY count(*) DESC, causa_acidente) AS place
    FROM stretches WHERE causa_acidente IS NOT NULL GROUP BY uf, br, segment_km, ano, causa_acidente),
first AS (SELECT min(year(data_inversa)) AS ano FROM ({SILVER_SQL}))
SELECT y.uf, y.br, y.segment_km, y.ano, y.accidents, y.deaths,
       CASE WHEN y.ano > first.ano THEN y.accidents - coalesce(b.accidents, 0) END AS accidents_change,
       CASE WHEN y.ano > first.ano THEN y.deaths - coalesce(b.deaths, 0) END AS deaths_change,
       c.causa_acidente AS top_cause, coalesce(c.n, 0) AS top_cause_accidents
FROM years y CROSS JOIN first
LEFT JOIN years b ON b.uf = y.uf AND b.br = y.br AND b.segment_km = y.segment_km AND b.ano = y.ano - 1
LEFT JOIN causes c ON c.uf = y.uf AND c.br = y.br AND c.segment_km = y.segment_km AND c.ano = y.ano AND c.place = 1
"""

# Accidents and deaths by hour of day.
RISKIEST_HOURS_SQL = f"""
SELECT hour, accidents, deaths, {_round4("deaths", "accidents")} AS deaths_per_accident
FROM (SELECT substr(horario, 1, 2)::INT AS hour, count(*)::BIGINT AS accidents, sum(mortos)::BIGINT AS deaths
      FROM ({SILVER_SQL}) s WHERE horario IS NOT NULL GROUP BY ALL)
"""

# Accidents and deaths by weekday and daylight phase.
DEATHS_BY_WEEKDAY_PHASE_SQL = f"""
SELECT (isodow(data_inversa) - 1)::INT AS weekday, coalesce(fase_dia, 'Ignorado') AS fase_dia,
       count(*)::BIGINT AS accidents, sum(mortos)::BIGINT AS deaths
FROM ({SILVER_SQL}) s GROUP BY ALL
"""

# Severity by weather condition.
WEATHER_SEVERITY_SQL = f"""
SELECT condicao_metereologica, accidents, deaths, injured, {_round4("fatal", "accidents")} AS fatal_share
FROM (SELECT coalesce(condicao_metereologica, 'Ignorado') AS condicao_metereologica, count(*)::BIGINT AS accidents,
             sum(mortos)::BIGINT AS deaths, sum(feridos_graves + feridos_leves)::BIGINT AS injured,
             count(*) FILTER (WHERE mortos > 0)::BIGINT AS fatal
      FROM ({SILVER_SQL}) s GROUP BY ALL)
"""

# Per file: rows of other years and the longest landing lag.
LATE_REPORT_LAG_SQL = f"""
SELECT s.source_file, regexp_extract(s.source_file, '(\\d{{4}})', 1)::INT AS file_year,
       count(*)::BIGINT AS dated_rows,
       count(*) FILTER (WHERE year(s.data_inversa) < regexp_extract(s.source_file, '(\\d{{4}})', 1)::INT)::BIGINT AS late_rows,
       count(*) FILTER (WHERE year(s.data_inversa) > regexp_extract(s.source_file, '(\\d{{4}})', 1)::INT)::BIGINT AS early_rows,
       max(date_diff('day', s.data_inversa, (p.ingested_at AT TIME ZONE 'UTC')::DATE))::INT AS max_lag_days
FROM ({SILVER_SQL}) s JOIN (SELECT source_file, source_row, ingested_at FROM ({POSITIONS_SQL}) q) p
  USING (source_file, source_row)
GROUP BY s.source_file
"""

# Per file: repeated landings and repeated content.
DUPLICATE_ROW_AUDIT_SQL = f"""
WITH per_pos AS (SELECT source_file, source_row, count(*) AS copies FROM accident_rows GROUP BY ALL),
contents AS (SELECT DISTINCT source_file, source_row, {", ".join(RAW_VALUE_COLUMNS)} FROM accident_rows),
groups AS (SELECT source_file, count(*) AS n FROM contents GROUP BY source_file, {", ".join(RAW_VALUE_COLUMNS)})
SELECT p.source_file, p.landed_rows, p.positions, p.repeated_positions, coalesce(g.repeats, 0)::BIGINT AS content_repeats
FROM (SELECT source_file, sum(copies)::BIGINT AS landed_rows, count(*)::BIGINT AS positions,
             count(*) FILTER (WHERE copies > 1)::BIGINT AS repeated_positions FROM per_pos GROUP BY ALL) p
LEFT JOIN (SELECT source_file, sum(n - 1) AS repeats FROM groups GROUP BY ALL) g USING (source_file)
"""

# Per file: positions against silver, rejects and facts.
RECONCILE_LAYERS_SQL = f"""
WITH c AS ({CLEANED_POSITIONS_SQL}), s AS ({SILVER_SQL}), f AS ({FACT_SQL})
SELECT c.source_file, count(*)::BIGINT AS positions,
       count(*) FILTER (WHERE outcome = 'no_date')::BIGINT AS no_date,
       count(*) FILTER (WHERE outcome = 'overflow')::BIGINT AS overflow,
       count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS silver_rows,
       count(*) FILTER (WHERE outcome = 'ok' AND c.uf IS NULL)::BIGINT AS no_location,
       count(f.source_id)::BIGINT AS fact_rows
FROM c LEFT JOIN s USING (source_file, source_row) LEFT JOIN f ON f.source_id = s.id
GROUP BY c.source_file
"""

# Rows per layer after one full run: bronze per source year and in total, silver, fact.
LAYER_COUNTS_SQL = f"""
WITH p AS ({POSITIONS_SQL}), s AS ({SILVER_SQL}), f AS ({FACT_SQL})
SELECT 'bronze' AS layer, regexp_extract(source_file, '(\\d{{4}})', 1) AS source_year, count(*)::BIGINT AS row_count
FROM p GROUP BY 2
UNION ALL SELECT 'bronze', NULL, count(*)::BIGINT FROM p
UNION ALL SELECT 'silver', NULL, count(*)::BIGINT FROM s
UNION ALL SELECT 'fact', NULL, count(*)::BIGINT FROM f
"""

# Rows appended to silver by run 1 (landed before 2021 UTC), run 2 (the rest) and a repeat of run 2.
APPEND_SILVER_SQL = f"""
WITH c AS ({CLEANED_POSITIONS_SQL}), p AS ({POSITIONS_SQL})
SELECT 1::INT AS run, count(*) FILTER (WHERE p.ingested_at < TIMESTAMPTZ '2021-01-01 00:00:00+00')::BIGINT AS rows_appended
FROM c JOIN p USING (source_file, source_row) WHERE c.outcome = 'ok'
UNION ALL
SELECT 2, count(*) FILTER (WHERE p.ingested_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00')::BIGINT
FROM c JOIN p USING (source_file, source_row) WHERE c.outcome = 'ok'
UNION ALL SELECT 3, 0::BIGINT
"""

_RUN = "CASE WHEN p.ingested_at < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 1 ELSE 2 END"

# Facts after two runs: silver ids continue across runs, facts keyed in source-id order.
APPEND_FACT_SQL = f"""
WITH c AS ({CLEANED_POSITIONS_SQL}), p AS ({POSITIONS_SQL}),
ok AS (SELECT c.source_file, c.source_row, c.uf, {_RUN} AS run
       FROM c JOIN p USING (source_file, source_row) WHERE c.outcome = 'ok'),
ids AS (SELECT *, row_number() OVER (ORDER BY run, source_file, source_row) AS id FROM ok)
SELECT row_number() OVER (ORDER BY id)::BIGINT AS sk_acidente, id::BIGINT AS source_id, run::INT AS run
FROM ids WHERE uf IS NOT NULL
"""

# Location members after a load of the early arrivals and a load of all silver rows.
INSERT_IF_ABSENT_SQL = f"""
WITH s AS ({SILVER_SQL}), p AS ({POSITIONS_SQL}),
r AS (SELECT s.id, s.uf, s.municipio, s.br, s.km, {_RUN} AS run
      FROM s JOIN p USING (source_file, source_row) WHERE s.uf IS NOT NULL),
m AS (SELECT min(id) FILTER (WHERE run = 1) AS first1, min(id) AS first_all FROM r GROUP BY uf, municipio, br, km),
k AS (SELECT CASE WHEN first1 IS NOT NULL THEN 1 ELSE 2 END AS load, coalesce(first1, first_all) AS src FROM m)
SELECT row_number() OVER (ORDER BY k.load, k.src)::BIGINT AS sk_localizacao, s.uf, s.municipio, s.br, s.km,
       s.regional, s.delegacia, s.uop, s.latitude, s.longitude, k.load::INT AS load
FROM k JOIN s ON s.id = k.src
"""

# Status of every catalogued year plus 2015; blank lines (spaces only) do not count.
SCAN_YEARS_SQL = """
WITH req AS (SELECT DISTINCT ano FROM source_files UNION SELECT 2015),
counts AS (SELECT source_file, count(*) AS n FROM csv_lines
           WHERE NOT regexp_full_match(hex(line), '(20)*') GROUP BY source_file),
named AS (SELECT ano, 'acidentes_' || ano || '.csv' AS source_file FROM req)
SELECT r.ano::INT AS ano, r.source_file,
       CASE WHEN f.header IS NULL THEN 'missing' WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'read' END AS status,
       (CASE WHEN f.header IS NOT NULL AND coalesce(c.n, 0) > 0 THEN c.n ELSE 0 END)::BIGINT AS data_lines
FROM named r LEFT JOIN source_files f USING (source_file) LEFT JOIN counts c USING (source_file)
"""

# Coordinates of every accident: its own, or those of the nearest located one on the highway.
LOCATE_ACCIDENTS_SQL = f"""
WITH s AS ({SILVER_SQL}),
located AS (SELECT * FROM s WHERE latitude <> 0 AND longitude <> 0),
near AS (SELECT q.uf, q.br, q.km, l.latitude, l.longitude, l.source_file, l.source_row, abs(l.km - q.km) AS off
         FROM (SELECT DISTINCT uf, br, km FROM s) q JOIN located l ON l.uf = q.uf AND l.br = q.br AND l.km IS NOT NULL AND q.km IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY q.uf, q.br, q.km ORDER BY abs(l.km - q.km), l.km, l.source_file, l.source_row) = 1)
SELECT source_file, source_row, latitude, longitude, source_file AS donor_file, source_row AS donor_row, 0::DECIMAL(11,3) AS km_off FROM located
UNION ALL
SELECT s.source_file, s.source_row, n.latitude, n.longitude, n.source_file, n.source_row, n.off
FROM s LEFT JOIN near n ON n.uf = s.uf AND n.br = s.br AND n.km = s.km
WHERE NOT coalesce(s.latitude <> 0 AND s.longitude <> 0, false)
"""

_FIXED = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in CIRCUMSTANCES)

# Accidents and fatal ones under every combination of circumstances that covers 1% of them.
FATAL_CIRCUMSTANCES_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT {", ".join(CIRCUMSTANCES)}, accidents, fatal_accidents, {_round4("fatal_accidents", "accidents")} AS fatal_share
FROM (SELECT {", ".join(CIRCUMSTANCES)}, count(*)::BIGINT AS accidents, count(*) FILTER (WHERE mortos > 0)::BIGINT AS fatal_accidents
      FROM s GROUP BY CUBE ({", ".join(CIRCUMSTANCES)})
      HAVING {_FIXED} AND count(*) * 100 >= (SELECT count(*) FROM s))
"""
