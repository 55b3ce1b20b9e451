"""Calendar attributes of a date, as stored in the time dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import _col


def calendar_attributes(d: Column | str) -> list[Column]:
    """The nine calendar columns of a date.

    ``ano`` is the calendar year next to an ISO week, so 2022-01-01 is year
    2022 in week 52. Weekdays run from Monday (0) to Sunday (6); names are
    English.
    """
    d = _col(d)
    weekday = F.weekday(d)
    return [
        F.year(d).cast("int").alias("ano"),
        F.quarter(d).cast("int").alias("trimestre"),
        F.month(d).cast("int").alias("mes"),
        F.date_format(d, "MMMM").alias("nome_mes"),
        F.weekofyear(d).cast("int").alias("semana_ano"),
        F.dayofmonth(d).cast("int").alias("dia_mes"),
        weekday.cast("int").alias("dia_semana_num"),
        F.date_format(d, "EEEE").alias("dia_semana_nome"),
        (weekday >= 5).alias("fim_de_semana"),
    ]
