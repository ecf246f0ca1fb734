"""Pieces shared by the DuckDB SQL that states what some jobs return.

The SQL itself sits beside each job, as a module constant ending in ``_SQL``.
"""

from __future__ import annotations


def strict_time(text: str) -> str:
    """DuckDB expression: ``text`` as a timestamp only when it is exactly
    ``yyyy-MM-dd HH:mm:ss`` with an optional 1 to 9 digit fraction (kept to
    microseconds), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') "
        f"THEN try_strptime(substr({text}, 1, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds("
        f"CASE WHEN length({text}) > 20 THEN CAST(rpad(substr({text}, 21, 6), 6, '0') AS BIGINT) ELSE 0 END) "
        "END)"
    )


def message_text(table: str) -> str:
    """DuckDB subquery: one row per message of a landed topic, payload as UTF-8 text."""
    return (
        f"(SELECT \"partition\", \"offset\", try(decode(value)) AS text "
        f"FROM (SELECT DISTINCT topic, \"partition\", \"offset\", value FROM {table}))"
    )
