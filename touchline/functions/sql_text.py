"""Helpers for formatting SQL identifiers and literals.

Wide tables need hundreds of similar expressions. A SQL string costs one JVM call per expression
instead of one per operator, and those calls dominate the time spent building such a plan.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format column names as comma-separated quoted identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    """Format ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float | None) -> str:
    """Format ``number`` as a SQL double without precision loss; None becomes a null double."""
    return (
        "CAST(NULL AS DOUBLE)"
        if number is None
        else f"CAST('{float(number)!r}' AS DOUBLE)"
    )
