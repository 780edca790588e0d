"""SQL expressions for numeric parsing, non-finite value handling and overflow-safe means."""

import math

from tablevet.functions.sql import double, literal

# Matches an ASCII decimal with optional sign, exponent and surrounding spaces. Spark's cast also
# accepts '20f', 'NaN' and hexadecimal. Possessive quantifiers keep matching linear in the length.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Scaling by a power of two preserves precision and allows summing 2**64 finite doubles.
_OVERFLOW_SCALE = 2.0**64


def is_finite(number: str) -> str:
    """Build a predicate that is false for NaN and infinities, and null for null input."""
    return f"(abs({number}) < {double(math.inf)})"


def finite_or_null(number: str) -> str:
    """Cast to double, replacing non-finite values with null."""
    return f"IF({is_finite(f'double({number})')}, double({number}), NULL)"


def try_parse_double(text: str) -> str:
    """Parse text as a double, yielding null if invalid and infinity on exponent overflow."""
    string_expr = f"string({text})"
    # Numeric strings sort between ' ' and ':', so words and empty strings skip the regex.
    is_numeric = f"{string_expr} > ' ' AND {string_expr} < ':' AND {string_expr} RLIKE {literal(_DECIMAL_PATTERN)}"
    return f"IF({is_numeric}, double({string_expr}), NULL)"


def mean(number: str) -> str:
    """Compute the mean as a double, even if the sum would overflow the column's type."""
    return f"avg(double({number}) * {double(1 / _OVERFLOW_SCALE)}) * {double(_OVERFLOW_SCALE)}"


def weighted_mean(number: str, weight: str, over: str = "") -> str:
    """Compute the mean weighted by ``weight``, optionally over a window."""
    scaled_sum = f"sum({number} * {double(1 / _OVERFLOW_SCALE)} * {weight}) {over}"
    return f"try_divide({scaled_sum}, sum({weight}) {over}) * {double(_OVERFLOW_SCALE)}"


def clamp(average: str, low: str, high: str) -> str:
    """Clamp a mean to ``[low, high]``, since floating-point error can push it out of range."""
    return f"IF(isnan({average}), {average}, least(greatest({average}, {low}), {high}))"


def widen_count(count: str) -> str:
    """Cast a count to a decimal wide enough to multiply by another count without overflow."""
    return f"CAST({count} AS DECIMAL(38, 0))"
