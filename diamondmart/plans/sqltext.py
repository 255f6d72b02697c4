"""Helpers for composing the DuckDB statements that document and cross-check the queries."""

from __future__ import annotations

from diamondmart.settings import FIRST_LOAD_TIME


def with_ctes(ctes: dict[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items()) + "\n" + body


def timestamp_literal(ts) -> str:
    return f"TIMESTAMPTZ '{ts.strftime('%Y-%m-%d %H:%M:%S')}+00'"


T0_SQL = timestamp_literal(FIRST_LOAD_TIME)


def quoted_list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def case_in(col: str, table: dict[str, list[str]], default: str) -> str:
    """CASE that maps list membership of ``col`` to the list's label."""
    whens = " ".join(f"WHEN {col} IN ({quoted_list(names)}) THEN '{label}'" for label, names in table.items())
    return f"CASE {whens} ELSE '{default}' END"


def ladder(col: str, op: str, steps, default: str) -> str:
    """CASE over thresholds: the first step whose bound ``col {op} bound`` holds."""
    whens = " ".join(f"WHEN {col} {op} CAST({bound} AS DOUBLE) THEN '{label}'" for bound, label in steps)
    return f"CASE {whens} ELSE '{default}' END"
