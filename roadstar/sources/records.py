"""Records of CSV files in which a quoted field may hold line breaks.

Whether a line begins inside a quoted field depends on every line before it. But
each line, whatever came before, either settles that state for the next line,
turns it around or leaves it alone, and such effects add up in any grouping. So
each piece of a file is summed up by a task of its own, a running total over the
pieces (one row each) gives the state in which each one begins, and all records
are found in parallel, wherever a file is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import decode_latin1

PIECE_BITS = 16  # about 65,000 lines are a piece

# A complete quoted field; quotes inside it are doubled.
_QUOTED = r'(?<=^|;)"[^"]*+(?:""[^"]*+)*+"'


def _left_open(text: Column) -> Column:
    """True if a quoted field begins on the line and does not end there."""
    return F.regexp_replace(text, _QUOTED, "").rlike('(?:^|;)"')


def _running_state(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add the state after each row, and before it, for a group that begins outside and inside quotes.

    `outside` and `inside` hold the state after the row alone for both beginnings;
    they are replaced by those after all rows up to it, and `was_outside` and
    `was_inside` are the ones before it.
    """
    window = Window.partitionBy(*group).orderBy(order)
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turned = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(upto)
    settled = F.when(F.col("outside") == F.col("inside"), F.struct(F.col("outside").alias("state"), F.col("_turns").alias("turns")))
    rows = rows.withColumn("_turns", turned).withColumn("_last", F.last(settled, ignorenulls=True).over(upto))
    odd = F.col("_turns") % 2 == 1
    known = F.col("_last.state") != ((F.col("_turns") - F.col("_last.turns")) % 2 == 1)
    rows = rows.withColumns({"outside": F.coalesce(known, odd), "inside": F.coalesce(known, ~odd)}).drop("_turns", "_last")
    return rows.withColumns({"was_outside": F.coalesce(F.lag("outside").over(window), F.lit(False)),
                             "was_inside": F.coalesce(F.lag("inside").over(window), F.lit(True))})


def line_text(lines: DataFrame) -> Column:
    """The text of `line`, which holds text or ISO-8859-1 bytes."""
    return F.col("line") if lines.schema["line"].dataType.typeName() == "string" else decode_latin1("line")


def join_quoted_lines(lines: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """Records of numbered lines: `source_file`, `record_no`, `line_no` and `line`.

    `lines` has `source_file`, `line_no` and `line`, without the line feed. Lines
    that belong to one quoted field are joined by line feeds; carriage returns
    inside it stay, and the one at the end of a record goes. Records are counted
    from 1 in each file, blank lines between them are left out, and `line_no` is
    that of a record's first line. A field whose quote never closes takes the
    rest of its file.
    """
    text = line_text(lines)
    quoted = text.contains('"')
    rows = lines.select(
        "source_file", F.col("line_no").cast("long").alias("line_no"), text.alias("line"),
        F.shiftright(F.col("line_no").cast("long"), piece_bits).alias("piece"),
        F.when(quoted, _left_open(text)).otherwise(False).alias("outside"),
        F.when(quoted, _left_open(F.concat(F.lit('"'), text))).otherwise(True).alias("inside"),
    )
    piece = ["source_file", "piece"]
    rows = _running_state(rows, piece, "line_no")
    filled = F.btrim(F.col("line"), F.lit(" \t\r")) != ""
    upto = Window.partitionBy(*piece).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"n_{s}": F.sum((~F.col(f"was_{s}") & filled).cast("long")).over(upto) for s in ("outside", "inside")})

    last = lambda s: F.max(F.col("line_no") * 2 + F.col(s).cast("int")) % 2 == 1
    pieces = rows.groupBy(*piece).agg(last("outside").alias("outside"), last("inside").alias("inside"),
                                      F.max("n_outside").alias("n_outside"), F.max("n_inside").alias("n_inside"))
    pieces = _running_state(pieces, ["source_file"], "piece")
    before = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    found = F.when(F.col("was_outside"), F.col("n_inside")).otherwise(F.col("n_outside"))
    pieces = pieces.select(*piece, F.col("was_outside").alias("begins_inside"), F.coalesce(F.sum(found).over(before), F.lit(0)).alias("earlier"))

    pick = lambda name: F.when(F.col("begins_inside"), F.col(f"{name}inside")).otherwise(F.col(f"{name}outside"))
    rows = rows.join(pieces, piece).select(
        "source_file", (F.col("earlier") + pick("n_")).alias("record_no"), "line_no", "line", pick("was_").alias("goes_on"), pick("").alias("open"))
    whole = rows.where(~F.col("goes_on") & ~F.col("open") & filled).select("source_file", "record_no", "line_no", "line")
    parts = rows.where("goes_on or open").groupBy("source_file", "record_no").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    joined = parts.select("source_file", "record_no", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.line", "\n").alias("line"))
    ended = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    return whole.unionByName(joined).withColumn("line", ended)
