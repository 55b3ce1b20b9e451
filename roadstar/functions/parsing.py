"""Typed parsing of dirty text fields (Column -> Column).

Every function fails to null instead of raising, so one bad value never
fails a task under ANSI mode. Functions that can overflow return a struct of
``value`` and ``overflow`` so that callers can reject the row. With ``stripped``
the text has been through ``stripped_text`` already.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import stripped_text
from roadstar.model import DATE_FORMATS

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent (counts only).
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
COUNT_PATTERN = rf"^{_NUMBER}([eE][+-]?[0-9]+)?$"
DECIMAL_PATTERN = rf"^{_NUMBER}$"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def parse_date(c: Column | str, formats: list[str] | None = None, stripped: bool = False) -> Column:
    """Date in the first layout that fits, after stripping; else null.

    Layouts that carry a time of day keep only the date. A layout is only
    tried on texts that contain its separators, which gives the same result
    as trying them all in order while sparing the parser most failures.
    """
    s = stripped_text(c, stripped)
    tries = []
    for fmt in formats or DATE_FORMATS:
        parsed = F.to_date(F.try_to_timestamp(s, F.lit(fmt))) if "H" in fmt else F.try_to_date(s, fmt)
        guard = F.lit(True)
        for sep in sorted({ch for ch in fmt if not ch.isalpha()}):
            guard = guard & F.instr(s, sep).cast("boolean")
        for sep in sorted({" ", ":", "/", "-"} - {ch for ch in fmt if not ch.isalpha()}):
            guard = guard & ~F.instr(s, sep).cast("boolean")
        tries.append(F.when(guard, parsed))
    return F.coalesce(*tries)


def parse_time(c: Column | str, stripped: bool = False) -> Column:
    """``H:m:s`` with hour 0-23 and minute and second 0-59, as ``HH:mm:ss``."""
    s = stripped_text(c, stripped)
    parsed = F.try_to_timestamp(s, F.lit("H:m:s"))
    return F.when(s.rlike(TIME_PATTERN), F.date_format(parsed, "HH:mm:ss"))


def coerce_count(c: Column | str, stripped: bool = False) -> Column:
    """Count text to ``struct(value int, overflow boolean)``.

    Missing, null-token or non-numeric text gives 0. A number is truncated
    toward zero; negatives stay. A value outside the int range gives a null
    value and ``overflow`` true.
    """
    s = stripped_text(c, stripped)
    numeric = s.rlike(COUNT_PATTERN)
    d = s.try_cast("double")
    in_range = (d > float(_INT_MIN) - 1.0) & (d < float(_INT_MAX) + 1.0)
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("int")
    overflow = F.coalesce(numeric & ~in_range, F.lit(False))
    value = F.when(~numeric | s.isNull(), F.lit(0)).when(in_range, truncated)
    return F.struct(value.alias("value"), overflow.alias("overflow"))


def parse_decimal_comma(c: Column | str, precision: int, scale: int, stripped: bool = False) -> Column:
    """Decimal-comma text to ``struct(value decimal(p,s), overflow boolean)``.

    Every ',' becomes '.'; only a plain decimal number (no exponent, no
    thousands separator) parses, rounded half up to ``scale`` places. A number
    whose rounded value does not fit ``decimal(precision, scale)`` gives a
    null value and ``overflow`` true.
    """
    s = F.translate(stripped_text(c, stripped), ",", ".")
    numeric = s.rlike(DECIMAL_PATTERN)
    rounded = s.try_cast(f"decimal(38,{scale})")
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
    fits = rounded.isNotNull() & (F.abs(rounded) < limit)
    overflow = F.coalesce(numeric & ~fits, F.lit(False))
    value = F.when(numeric & fits, rounded.cast(f"decimal({precision},{scale})"))
    return F.struct(value.alias("value"), overflow.alias("overflow"))


def round_half_up_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` for integers, exact and rounded half up (away from zero).

    Integer division avoids the intermediate rounding of decimal division:
    ``round(n / d, k) = sign(n) * ((2 * 10^k * |n| + d) div (2 * d)) / 10^k``
    for ``d > 0``.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    x = F.lit(2 * scale) * F.abs(n) + d
    y = F.lit(2) * d
    q = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-places))
    return (signed.cast("decimal(18,0)") * unit).cast(f"decimal(18,{places})")
