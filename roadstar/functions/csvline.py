"""Splitting of one semicolon-separated CSV line into its fields.

A field wrapped in double quotes may hold ';', and a doubled quote inside it
stands for one quote. The split is a single JVM regex, so it runs inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import _col

# One field starting at the line start or right after a ';': a quoted run
# (quotes doubled inside) or any text up to the next ';'. The separator is
# matched by a lookbehind, not consumed, so an empty first field does not
# hide the field after it. Possessive quantifiers keep the match linear on
# long free-text fields.
FIELD_PATTERN = r'(?<=^|;)("[^"]*+(?:""[^"]*+)*+"|[^;]*+)'


def decode_latin1(c: Column | str) -> Column:
    """Bytes of an ISO-8859-1 line to text."""
    return F.decode(_col(c), "ISO-8859-1")


def split_fields(line: Column | str) -> Column:
    """``array<string>`` of the raw fields of a line, quotes still on."""
    return F.regexp_extract_all(_col(line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column | str) -> Column:
    """Remove enclosing quotes and undouble inner quotes of a quoted field."""
    f = _col(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_line(line: Column | str) -> Column:
    """``array<string>`` of the unquoted fields of a line."""
    return F.transform(split_fields(line), unquote)
