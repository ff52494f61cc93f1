"""Column expressions over file names and paths.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name endings that mark a sequencer chunk (case-sensitive).
CHUNK_SUFFIX_PATTERN = r"\.(fastq|fq)(\.gz)?$"

# An extension starts at the last '.' that has some non-'.' character before it,
# the rule of Python's os.path.splitext.
_GZ_EXTENSION = r"(?s)^(\.*[^.].*)\.gz$"
_ANY_EXTENSION = r"(?s)^(\.*[^.].*)\.[^.]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(path) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def parent_dir(path) -> Column:
    """Text up to, not including, the last '/'; '' when there is none."""
    return F.regexp_extract(_col(path), r"(?s)^(.*)/", 1)


def stem(path) -> Column:
    """Basename without its last extension and, if that was '.gz', one more.

    '/x/a.fastq.gz' -> 'a', 'a.b.fastq' -> 'a.b', 'a.gz' -> 'a', '.gz' -> '.gz'.
    """
    name = basename(path)
    without_gz = F.regexp_replace(name, _GZ_EXTENSION, "$1")
    return F.regexp_replace(without_gz, _ANY_EXTENSION, "$1")


def snapshot_number(path) -> Column:
    """The integer after the last '_' of a snapshot's stem; NULL if it is not one."""
    digits = F.regexp_extract(F.substring_index(stem(path), "_", -1), r"^([0-9]+)$", 1)
    return digits.try_cast("bigint")


def is_chunk_name(file_name) -> Column:
    """True for names ending in .fastq, .fq, .fastq.gz or .fq.gz."""
    return _col(file_name).rlike(CHUNK_SUFFIX_PATTERN)


def natural_key(name) -> Column:
    """A sort key that orders names naturally: digit runs compare as numbers.

    The name is cut into alternating non-digit and digit runs, starting with a
    (possibly empty) non-digit run, so runs at the same position are always of
    the same kind. A digit run becomes (length without leading zeros, digits
    without leading zeros), which orders like the number it spells at any
    length. Arrays of structs compare element by element, shorter first on a
    common prefix, which is the order of Python lists. Names equal under this
    key must be ordered by plain text afterwards.
    """
    # A shared leading character keeps the first run a non-digit run.
    runs = F.regexp_extract_all(F.concat(F.lit("~"), _col(name)), F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def run_key(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+(?=[0-9])", "")
        is_number = run.rlike(r"^[0-9]")
        return F.struct(
            F.when(is_number, F.lit(None).cast("string")).otherwise(run).alias("text"),
            F.when(is_number, F.length(digits)).alias("width"),
            F.when(is_number, digits).alias("digits"),
        )

    return F.transform(runs, run_key)
