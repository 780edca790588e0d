"""Strict parsing of JSON Lines against a declared schema.

Spark's JSON reader is too permissive for data quality checks. It coerces numbers to strings,
parses dates leniently, and ignores anything after the first object on a line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tablevet.functions.fields import make_unique_column_name, check_name_collisions
from tablevet.functions.sql import any_of, literal, quote_identifier, quote_identifiers

BLANK = "blank"
MALFORMED = "malformed"
PARSED = "parsed"

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_BLANK_PATTERN = r"(?U)^\s*+\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_json_lines(df: DataFrame, body_column: str, schema: StructType) -> DataFrame:
    """Parse each line, adding a column per schema field and a ``line_outcome`` column.

    A line is ``blank`` if it is null or only whitespace. It is ``parsed`` if it is exactly one
    JSON object whose declared fields match their types or are null or absent; other fields are
    ignored. Any other line is ``malformed``. The fields are null unless the line is parsed.

    Supported field types are string, boolean, int, bigint, double, and date (YYYY-MM-DD).
    """
    check_name_collisions([*df.columns, *schema.names], ["line_outcome"])
    check_name_collisions(df.columns, schema.names)
    body = quote_identifier(body_column)
    json_col = make_unique_column_name("_json", df)
    # Wrap the line in an array between two sentinels to verify that it is exactly one JSON value.
    # The sentinels hold the line's own hash, so its content cannot spoof them. Any JSON value can
    # be read as a string, so a _line_hash field in the line itself is harmless.
    sentinel = f"""concat('{{"_line_hash":', xxhash64({body}), '}}')"""
    wrapped_json = (
        f"""concat('{{"parts":[', {sentinel}, ',', {body}, ',', {sentinel}, ']}}')"""
    )
    fields_ddl = ", ".join(
        f"{quote_identifier(field.name)}: {_get_parse_type(field.dataType)}"
        for field in schema
    )
    wrapper_schema = (
        f"parts ARRAY<STRUCT<{fields_ddl}, _line_hash: STRING>>, corrupt STRING"
    )
    is_single_object = (
        f"{json_col}.corrupt IS NULL AND size({json_col}.parts) = 3 AND get({json_col}.parts, 1) IS NOT NULL"
        f" AND get({json_col}.parts, 0)._line_hash = string(xxhash64({body}))"
        f" AND get({json_col}.parts, 2)._line_hash = string(xxhash64({body}))"
    )
    raw_exprs = {
        quote_identifier(
            field.name
        ): f"get({json_col}.parts, 1).{quote_identifier(field.name)}"
        for field in schema
    }
    cast_exprs = [
        f"{_cast_parsed_field(raw_exprs[quote_identifier(f.name)], f.dataType)} AS {quote_identifier(f.name)}"
        for f in schema
    ]
    has_type_mismatch = any_of(
        f"{name} IS NULL AND string({raw_exprs[name]}) IS NOT NULL"
        for name in raw_exprs
    )
    outcome = (
        f"CASE WHEN {is_single_object} AND NOT {has_type_mismatch} THEN '{PARSED}'"
        f" WHEN {body} IS NULL OR {body} RLIKE {literal(_BLANK_PATTERN)} THEN '{BLANK}'"
        f" ELSE '{MALFORMED}' END"
    )
    return (
        df.selectExpr(
            "*",
            f"from_json({wrapped_json}, {literal(wrapper_schema)}, {_JSON_OPTIONS}) AS {json_col}",
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"{outcome} AS line_outcome")
        .selectExpr(
            *quote_identifiers(df.columns),
            *[
                f"IF(line_outcome = '{PARSED}', {name}, NULL) AS {name}"
                for name in raw_exprs
            ],
            "line_outcome",
        )
    )


def _get_parse_type(dtype: DataType) -> str:
    """Return the SQL type to parse a field as. VARIANT preserves whether it was a JSON string."""
    if isinstance(dtype, StringType):
        return "VARIANT"
    if isinstance(dtype, DateType):
        return "STRING"
    if isinstance(dtype, BooleanType | IntegerType | LongType | DoubleType):
        return dtype.simpleString()
    raise ValueError(f"JSON fields of type {dtype.simpleString()} are not supported")


def _cast_parsed_field(raw_expr: str, dtype: DataType) -> str:
    """Return SQL that casts a parsed field to its declared type, yielding null on a mismatch."""
    if isinstance(dtype, StringType):
        return f"IF(schema_of_variant({raw_expr}) = 'STRING', string({raw_expr}), NULL)"
    if isinstance(dtype, DateType):
        return f"IF({raw_expr} RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast({raw_expr} AS DATE), NULL)"
    return raw_expr
