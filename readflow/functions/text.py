"""Column expressions over free text: trimming, tokens and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the
# information separators U+001C to U+001F. Spark's trim() only removes spaces.
WHITE_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

# Line boundaries as Python's str.splitlines() sees them: \r\n, \n, \r, \v, \f,
# \x1c, \x1d, \x1e, \x85, \u2028 and \u2029.
LINE_BREAK_CLASS = r"[\n\x{0b}\x{0c}\r\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]"
LINE_BREAK = r"(?:\r\n|" + LINE_BREAK_CLASS + ")"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(_col(c), rf"(?U)\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", "")


def first_token(c) -> Column:
    """Text up to the first white space."""
    return F.regexp_extract(_col(c), rf"(?sU)^((?:(?!{WHITE_SPACE_CLASS}).)*)", 1)


def read_id(header) -> Column:
    """A FASTQ read id: the header without its leading '@', up to the first white space."""
    h = _col(header)
    return first_token(F.when(h.startswith("@"), F.substring(h, 2, 1 << 30)).otherwise(h))


def last_line(c) -> Column:
    """The last line of a text, as str.splitlines()[-1] would give it.

    A final line break ends the last line rather than starting an empty one, so
    'a\\n/b\\n' gives '/b' while 'a\\n\\n' gives ''. NULL stays NULL.
    """
    lines = F.regexp_replace(_col(c), LINE_BREAK, "\n")
    return F.substring_index(F.regexp_replace(lines, r"\n\z", ""), "\n", -1)


def contains(c, needle: str) -> Column:
    """Case-sensitive substring test that treats NULL text as ''."""
    return F.coalesce(_col(c), F.lit("")).contains(needle)
