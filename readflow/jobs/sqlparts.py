"""Pieces of the reference SQL that several jobs' tests share.

Each job module states what its job returns as SQL over the run's tables
(registered as views under their names), written for DuckDB; the tests run
that SQL and compare it with the job's result. These helpers spell out the
string rules in that SQL.
"""

from __future__ import annotations

# Unicode white space plus U+001C..U+001F, the characters Python's str.strip() removes.
WHITE_SPACE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# Line boundaries of str.splitlines().
LINE_BREAKS = r"[\n\x{0b}\x{0c}\r\x{1c}\x{1d}\x{1e}\x{85}\x{2028}\x{2029}]"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def basename(expr: str) -> str:
    return f"regexp_replace({expr}, '^.*/', '')"


def stem(expr: str) -> str:
    return (f"regexp_replace(regexp_replace({basename(expr)}, '^(\\.*[^.].*)\\.gz$', '\\1'), "
            f"'^(\\.*[^.].*)\\.[^.]*$', '\\1')")


def snapshot_number(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({stem(expr)}, '_([0-9]+)$', 1) AS BIGINT)"


def nan_to_null(expr: str) -> str:
    # Compared as text: DuckDB folds isnan() to false from Parquet column statistics.
    return f"(CASE WHEN CAST({expr} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {expr} END)"


def sample_status(out: str) -> str:
    return (f"(CASE WHEN contains({out}, 'does not exist') THEN 0 "
            f"WHEN contains({out}, 'Is Ready') AND contains({out}, 'True') THEN 3 "
            f"WHEN contains({out}, 'Is Ready') THEN 1 ELSE 8 END)")


def sample_fatal(out: str) -> str:
    return (f"(NOT contains({out}, 'does not exist') AND NOT contains({out}, 'Is Ready') "
            f"AND contains({out}, 'Session terminated'))")


# The ledger as a fold of the write log: trimmed keys, first attributes, last status.
LEDGER_CTE = f"""
ledger_writes AS (
  SELECT seq, {trim('sample_id')} AS sample_id, {trim('barcode')} AS barcode,
         {trim('file_path')} AS file_path, {trim('remote_path')} AS remote_path, status, tag
  FROM status_events),
ledger AS (
  SELECT file_path, arg_min_null(sample_id, seq) AS sample_id, arg_min_null(barcode, seq) AS barcode,
         arg_min_null(remote_path, seq) AS remote_path, arg_max_null(status, seq) AS status,
         arg_min_null(tag, seq) AS tag, min(seq) AS first_seq
  FROM ledger_writes GROUP BY file_path)"""

# The platform's latest sample-status answer per key.
PLATFORM_STATUS_CTE = f"""
status_replies AS (
  SELECT DISTINCT ON (seq) seq, key, coalesce(output, '') AS o, received_at
  FROM platform_replies WHERE kind = 'sample_status'),
platform_status AS (
  SELECT key, {sample_status('o')} AS status, {sample_fatal('o')} AS fatal, seq, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM status_replies)
  WHERE rn = 1)"""
