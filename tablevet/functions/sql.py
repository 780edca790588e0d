"""Safely quote identifiers and literals in Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply ``quote_identifier`` to each name."""
    return [quote_identifier(name) for name in names]


def column_path(*path: str) -> str:
    """Build a quoted reference to a column or nested field."""
    # Spark applies variable substitution to ${name}, even inside quotes. Escape it by inserting
    # an unset variable, which expands to an empty string, between the dollar sign and the brace.
    return ".".join(quote_identifiers(path)).replace("${", "$${tablevet.unset}{")


def literal(text: str) -> str:
    """Build an escaped string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def double(number: float) -> str:
    """Build a double literal; Spark would parse a bare ``0.4`` as a decimal."""
    return f"double('{float(number)!r}')"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def named_struct(**fields: object) -> str:
    """Build a struct with one named field per expression."""
    pairs = (f"'{name}', {expression}" for name, expression in fields.items())
    return f"named_struct({', '.join(pairs)})"


def total(terms: Iterable[str], operator: str = "+") -> str:
    """Sum the terms as a balanced expression tree, since Spark cannot analyse a long chain."""
    terms = list(terms)
    if len(terms) < 2:
        return terms[0] if terms else "0L"
    middle = len(terms) // 2
    return f"({total(terms[:middle], operator)} {operator} {total(terms[middle:], operator)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR, yielding false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build a window clause partitioned by the columns in ``partition_by``."""
    partition = ", ".join(quote_identifiers(partition_by))
    clauses = [
        partition and f"PARTITION BY {partition}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]
