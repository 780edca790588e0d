"""SQL expressions for normalizing text and detecting blank or placeholder values."""

import string
from collections.abc import Sequence

from tablevet.functions.sql import literal

# Common missing-value placeholders from manual entry and export tools.
PLACEHOLDERS = ("n/a", "null", "none", "nan", "unknown", "-")

_PADDING = " \t\r\n"


def normalize_text(text: str) -> str:
    """Trim surrounding spaces and uppercase ASCII letters."""
    return _ascii_upper(f"trim({text})")


def is_blank(text: str) -> str:
    """Build a predicate matching text that is empty or only spaces, tabs and line breaks."""
    return f"({_trim_whitespace(text)} = '')"


def is_placeholder(text: str, placeholders: Sequence[str] = PLACEHOLDERS) -> str:
    """Build a predicate matching placeholders, ignoring surrounding whitespace and ASCII case."""
    if not placeholders:
        return "false"
    trimmed = _trim_whitespace(text)
    max_bytes = max(len(word.encode()) for word in placeholders)
    in_list = ", ".join(_ascii_upper(literal(word)) for word in placeholders)
    return f"(octet_length({trimmed}) <= {max_bytes} AND {_ascii_upper(trimmed)} IN ({in_list}))"


def shape(text: str) -> str:
    """Derive a format pattern: ASCII uppercase runs become A, lowercase runs a, digit runs 9."""
    for pattern, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        text = f"regexp_replace({text}, '{pattern}', '{symbol}')"
    return text


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(_PADDING)})"


def _ascii_upper(text: str) -> str:
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
