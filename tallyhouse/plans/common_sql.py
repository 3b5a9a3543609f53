"""Shared DuckDB SQL fragments."""

from collections.abc import Iterable


def round_half_up_sql(expr: str, decimals: int = 2) -> str:
    """Return SQL that rounds a double half-up by its decimal value, not its binary approximation."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), {decimals}) AS DOUBLE)"


def has_tags_sql(*tags: str) -> str:
    return (
        "("
        + " AND ".join(f"coalesce(list_contains(tags, '{t}'), false)" for t in tags)
        + ")"
    )


def all_present_sql(columns: Iterable[str]) -> str:
    return (
        "("
        + " AND ".join(f"coalesce(NOT isnan({name}), false)" for name in columns)
        + ")"
    )
