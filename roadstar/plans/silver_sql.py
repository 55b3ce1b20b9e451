"""Reference SQL (DuckDB dialect) for the silver cleaning rules.

These statements restate the cleaning rules in plain SQL over the landed
tables, registered as views under their own names. Tests run them in DuckDB
and compare with the Spark jobs. They are built once from the column lists
of ``roadstar.model`` so that both sides share one definition of the columns.
"""

from __future__ import annotations

from roadstar.functions.text import WHITE_SPACE_CLASS
from roadstar.model import (
    COUNT_COLUMNS,
    DECIMAL_COLUMNS,
    EXPECTED_COLUMNS,
    NULL_TOKENS,
    RAW_VALUE_COLUMNS,
    TEXT_COLUMNS,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = f"'^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$'"
_COUNT_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DEC_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_TIME_RE = r"'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$'"


def _nm(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS}, '', 'g')"


def _text(c: str) -> str:
    s = _strip(_nm(c))
    return f"CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END"


def _date(c: str) -> str:
    s = _strip(_nm(c))
    return (
        f"coalesce(try_strptime({s}, '%Y-%m-%d')::date, "
        f"try_strptime({s}, '%Y-%m-%d %H:%M:%S')::date, try_strptime({s}, '%d/%m/%Y')::date)"
    )


def _time(c: str) -> str:
    s = _strip(_nm(c))
    h = f"regexp_extract({s}, {_TIME_RE}, 1)"
    m = f"regexp_extract({s}, {_TIME_RE}, 2)"
    x = f"regexp_extract({s}, {_TIME_RE}, 3)"
    return (
        f"CASE WHEN regexp_full_match(coalesce({s}, ''), {_TIME_RE}) AND {h}::int < 24 AND {m}::int < 60 "
        f"AND {x}::int < 60 THEN lpad({h}, 2, '0') || ':' || lpad({m}, 2, '0') || ':' || lpad({x}, 2, '0') END"
    )


def _count_value(c: str) -> str:
    s = _strip(_nm(c))
    d = f"try_cast({s} AS double)"
    return (
        f"CASE WHEN {s} IS NULL OR NOT regexp_full_match({s}, {_COUNT_RE}) THEN 0 "
        f"WHEN {d} > -2147483649.0 AND {d} < 2147483648.0 THEN trunc({d})::int END"
    )


def _count_overflow(c: str) -> str:
    s = _strip(_nm(c))
    d = f"try_cast({s} AS double)"
    return (
        f"coalesce(regexp_full_match({s}, {_COUNT_RE}) "
        f"AND NOT ({d} > -2147483649.0 AND {d} < 2147483648.0), false)"
    )


def _dec_text(c: str) -> str:
    return f"replace({_strip(_nm(c))}, ',', '.')"


def _dec_value(c: str, p: int, s: int) -> str:
    t = _dec_text(c)
    r = f"try_cast({t} AS DECIMAL(38,{s}))"
    return (
        f"CASE WHEN regexp_full_match({t}, {_DEC_RE}) AND {r} IS NOT NULL AND abs({r}) < {10 ** (p - s)} "
        f"THEN {r}::DECIMAL({p},{s}) END"
    )


def _dec_overflow(c: str, p: int, s: int) -> str:
    t = _dec_text(c)
    r = f"try_cast({t} AS DECIMAL(38,{s}))"
    return f"coalesce(regexp_full_match({t}, {_DEC_RE}) AND ({r} IS NULL OR abs({r}) >= {10 ** (p - s)}), false)"


def _typed(c: str) -> str:
    if c == "data_inversa":
        return _date(c)
    if c == "horario":
        return _time(c)
    if c == "uf":
        return f"substr(upper({_text(c)}), 1, 2)"
    if c in TEXT_COLUMNS:
        return _text(c)
    if c in COUNT_COLUMNS:
        return _count_value(c)
    return _dec_value(c, *DECIMAL_COLUMNS[c])


_OVERFLOW = " OR ".join(
    [_count_overflow(c) for c in COUNT_COLUMNS] + [_dec_overflow(c, *DECIMAL_COLUMNS[c]) for c in DECIMAL_COLUMNS]
)

# Landed rows, one per file position.
POSITIONS_SQL = """
SELECT * FROM accident_rows
QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY ingested_at) = 1
"""

# Every position cleaned and typed, with its outcome: ok, no_date or overflow.
CLEANED_POSITIONS_SQL = f"""
SELECT source_file, source_row, data_inversa AS raw_date,
       {", ".join(f"{_typed(c)} AS {c}" for c in EXPECTED_COLUMNS)},
       CASE WHEN {_date("data_inversa")} IS NULL THEN 'no_date'
            WHEN {_OVERFLOW} THEN 'overflow' ELSE 'ok' END AS outcome
FROM ({POSITIONS_SQL}) p
"""

# The silver table: clean rows, ids dense by (source_file, source_row).
SILVER_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, source_row)::BIGINT AS id,
       {", ".join(EXPECTED_COLUMNS)}, source_file, source_row
FROM ({CLEANED_POSITIONS_SQL}) c WHERE outcome = 'ok'
"""

# Distinct date texts with the date they denote.
PARSE_DATE_SQL = f"""
SELECT raw, {_date("raw")} AS parsed
FROM (SELECT DISTINCT data_inversa AS raw FROM accident_rows WHERE data_inversa IS NOT NULL)
"""

# Distinct time texts with their canonical form.
PARSE_TIME_SQL = f"""
SELECT raw, {_time("raw")} AS parsed
FROM (SELECT DISTINCT horario AS raw FROM accident_rows WHERE horario IS NOT NULL)
"""

# Distinct count texts of the eight count columns with their integer.
COERCE_COUNTS_SQL = (
    f"SELECT raw, {_count_value('raw')} AS value FROM ("
    + " UNION ".join(f"SELECT {c} AS raw FROM accident_rows" for c in COUNT_COLUMNS)
    + ")"
)

# Distinct km and coordinate texts with their decimal value and overflow flag.
PARSE_DECIMAL_COMMA_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw, {_dec_value('raw', p, s)}::DECIMAL(20,8) AS value, "
    f"{_dec_overflow('raw', p, s)} AS overflow "
    f"FROM (SELECT DISTINCT {c} AS raw FROM accident_rows WHERE {c} IS NOT NULL)"
    for c, (p, s) in DECIMAL_COLUMNS.items()
)

# Distinct state texts, null included, with the normalized code.
NORMALIZE_STATE_SQL = f"""
SELECT raw, substr(upper({_text("raw")}), 1, 2) AS uf FROM (SELECT DISTINCT uf AS raw FROM accident_rows)
"""

# Distinct values of the text columns, cleaned.
CLEAN_TEXT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw, {_text('raw')} AS cleaned "
    f"FROM (SELECT DISTINCT {c} AS raw FROM accident_rows WHERE {c} IS NOT NULL)"
    for c in TEXT_COLUMNS
)

# Every position with missing-value tokens as nulls.
NULL_MARKERS_SQL = f"""
SELECT source_file, source_row, {", ".join(f"{_nm(c)} AS {c}" for c in RAW_VALUE_COLUMNS)}
FROM ({POSITIONS_SQL}) p
"""

# Positions whose date does not parse.
DROP_UNDATED_SQL = f"""
SELECT source_file, source_row, raw_date FROM ({CLEANED_POSITIONS_SQL}) c WHERE outcome = 'no_date'
"""

# Silver without lineage and audit columns, as read by the load.
SCAN_SILVER_SQL = f"SELECT id, {', '.join(EXPECTED_COLUMNS)} FROM ({SILVER_SQL}) s"
