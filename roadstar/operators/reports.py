"""Read queries over the star: detail pages, filtered summaries, rankings.

Arguments are validated before any Spark work, and every ordering is total
(ties broken on the group key) so that limits are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGE = 500
DEFAULT_PAGE = 50
MAX_TOP = 100
DEFAULT_TOP = 10


def _check_limit(limit: int, upper: int) -> int:
    if limit is None or not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= upper:
        raise ValueError(f"limit must be an integer from 1 to {upper}, got {limit!r}")
    return limit


def _check_state(uf: str | None) -> str | None:
    if uf is None:
        return None
    if not isinstance(uf, str) or len(uf) != 2:
        raise ValueError(f"uf must have exactly 2 characters, got {uf!r}")
    return uf.upper()


def check_page(limit: int, start: int, uf: str | None = None) -> None:
    """Raise a ValueError for a page that cannot be asked for, before any work."""
    _check_limit(limit, MAX_PAGE)
    _check_state(uf)
    if start is None or not isinstance(start, int) or isinstance(start, bool) or start < 0:
        raise ValueError(f"a page starts at a non-negative integer, got {start!r}")


def filter_state(details: DataFrame, uf: str | None) -> DataFrame:
    """Rows of one state, the code given in any case; ``None`` keeps all."""
    code = _check_state(uf)
    return details if code is None else details.where(F.col("uf") == F.lit(code))


def filter_year(summary: DataFrame, ano: int | None) -> DataFrame:
    """Rows of one year; ``None`` or 0 keeps all."""
    if ano is None or ano == 0:
        return summary
    return summary.where(F.col("ano") == F.lit(int(ano)))


def page_keyset(details: DataFrame, after: int = 0, limit: int = DEFAULT_PAGE, uf: str | None = None) -> DataFrame:
    """The ``limit`` smallest accident keys above ``after``, with a cursor.

    ``next_cursor`` is the page's largest key when the page is full, else
    null, so a full last page is followed by an empty one. The key filter
    reaches the fact scan, where files sorted by key skip earlier row groups.
    """
    check_page(limit, after, uf)
    rows = filter_state(details, uf).where(F.col("sk_acidente") > F.lit(after))
    page = rows.orderBy("sk_acidente").limit(limit)
    # The page holds at most 500 rows, so the window over it is tiny.
    whole = Window.partitionBy(F.lit(1))
    return page.withColumn(
        "next_cursor",
        F.when(F.count(F.lit(1)).over(whole) == limit, F.max("sk_acidente").over(whole)).cast("long"),
    )


def page_offset(details: DataFrame, offset: int = 0, limit: int = DEFAULT_PAGE, uf: str | None = None) -> DataFrame:
    """Detail rows in key order after skipping ``offset`` (matching) rows."""
    check_page(limit, offset, uf)
    return filter_state(details, uf).orderBy("sk_acidente").offset(offset).limit(limit)


def report_state_year(summary: DataFrame, ano: int | None = None) -> DataFrame:
    """State-by-year summary in year order, accidents descending, then state.

    ``position`` numbers the rows. The summary holds one row per (year,
    state), a table bounded by the calendar and the state codes, so a single
    ordered window over it is cheap.
    """
    rows = filter_year(summary, ano)
    order = Window.orderBy(F.col("ano").asc(), F.col("total_acidentes").desc(), F.col("uf").asc_nulls_first())
    return rows.select(F.row_number().over(order).cast("int").alias("position"), *summary.columns)


def top_causes(summary: DataFrame, ano: int | None = None, limit: int = DEFAULT_TOP) -> DataFrame:
    """The ``limit`` largest (year, cause) rows by accidents, numbered.

    Without a year the ranked items are (year, cause) pairs; years are not
    added up.
    """
    _check_limit(limit, MAX_TOP)
    rows = filter_year(summary, ano)
    top = rows.orderBy(F.col("total_acidentes").desc(), F.col("ano").asc(), F.col("causa_acidente").asc()).limit(limit)
    order = Window.orderBy(F.col("total_acidentes").desc(), F.col("ano").asc(), F.col("causa_acidente").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), *summary.columns)
