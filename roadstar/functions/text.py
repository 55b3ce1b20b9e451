"""Text cleaning expressions (Column -> Column), all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.model import NULL_TOKENS, PLACEHOLDER_TOKENS

# Unicode white space as Python's str.strip() removes it: ASCII blanks and
# controls 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
# Written with \x{...} escapes, which both Java regex and RE2 accept.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, for trimming without a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer Unicode white space, tabs included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def only_blanks(c: Column | str) -> Column:
    """True if all characters are visible Latin-1 letters and signs or plain blanks, as in most texts."""
    return ~_col(c).rlike(r"[^ -~\x{C0}-\x{FF}]")


def strip_known(c: Column | str, blanks: Column) -> Column:
    """The same as ``strip``, for a text of which ``only_blanks`` is known.

    Trimming a set of characters walks the whole text several times; trimming
    plain blanks looks at both ends only.
    """
    return F.when(blanks, F.trim(_col(c))).otherwise(strip(c))


def null_markers(c: Column | str) -> Column:
    """Null for an exact (case-sensitive, untrimmed) missing-value token."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def stripped_text(c: Column | str, stripped: bool = False) -> Column:
    """Null tokens to null, then strip; with ``stripped`` the text as it is, since that was done before."""
    return _col(c) if stripped else strip(null_markers(c))


def clean_text(c: Column | str, stripped: bool = False) -> Column:
    """Null tokens to null, strip, then '', 'nan' and 'None' to null.

    Case, accents and inner spaces are kept.
    """
    s = stripped_text(c, stripped)
    return F.when(~s.isin(PLACEHOLDER_TOKENS), s)


def normalize_state(c: Column | str, stripped: bool = False) -> Column:
    """A cleaned text, upper-cased and cut to its first two characters.

    No list of valid state codes is applied.
    """
    return F.substring(F.upper(clean_text(c, stripped)), 1, 2)


def normalize_name(c: Column | str) -> Column:
    """Header name to column name: lower-cased, stripped, spaces to '_'."""
    return F.replace(strip(F.lower(_col(c))), F.lit(" "), F.lit("_"))
