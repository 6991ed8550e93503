"""Render Python values and column names as Spark SQL strings."""

from collections.abc import Iterable, Mapping


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Return the values as comma-separated SQL string literals."""
    return ", ".join(map(quote, values))


def identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return the column names as comma-separated quoted identifiers."""
    return ", ".join(map(identifier, names))


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first true condition in `branches`."""
    clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {clauses} ELSE {otherwise} END" if branches else otherwise


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator to avoid recomputing it.

    The optimiser inlines a plain column's expression into downstream filters, but not a generator.
    """
    return f"explode(array({expression}))"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry."""
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]
