"""Helpers to write reference SQL (DuckDB dialect) for the jobs' own tests."""

from __future__ import annotations

from collections.abc import Iterable


def sql_list(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def sql_weights(weights: dict[str, float]) -> str:
    """A VALUES table (org, weight) of a weights map."""
    rows = ", ".join(f"('{k}', {float(v)!r})" for k, v in weights.items())
    return f"(VALUES {rows}) AS w(org, weight)"
