"""Resolve configured column names against a table schema."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CharType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from tablevet.errors import ColumnClashError, MissingColumnError
from tablevet.functions.sql import any_of, array, column_path, literal, total


@dataclass(frozen=True)
class Field:
    """A column or struct field with its display name, SQL expression and data type."""

    name: str
    sql: str
    dtype: DataType

    @property
    def is_number(self) -> bool:
        return isinstance(self.dtype, NumericType)

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType | CharType | VarcharType)

    @property
    def is_nested(self) -> bool:
        return isinstance(self.dtype, StructType | ArrayType | MapType | VariantType)

    @property
    def as_text(self) -> str:
        """SQL for an unambiguous string representation: hex for binary, JSON for nested types."""
        if isinstance(self.dtype, BinaryType):
            return f"hex({self.sql})"
        if self.is_nested:
            return f"to_json({self.sql}, map('ignoreNullFields', 'false'))"
        return f"string({self.sql})"

    @property
    def sortable(self) -> str:
        """SQL for a sort key: the value, or its string form if Spark cannot order the type."""
        return self.sql if _is_orderable(self.dtype) else self.as_text


def resolve_fields(df: DataFrame, names: Iterable[str]) -> list[Field]:
    """Resolve ``names`` to fields, removing duplicates and preserving order.

    Each name is matched against top-level columns first, then treated as a dotted path into a
    struct. Case sensitivity follows ``spark.sql.caseSensitive``.
    """
    normalize = get_name_normalizer(df)
    columns = {normalize(column.name): column for column in df.schema}
    fields = []
    for name in names:
        if column := columns.get(normalize(name)):
            fields.append(_to_top_level_field(column))
        elif nested := _resolve_nested_field(df.schema, name.split("."), normalize):
            fields.append(nested)
        else:
            raise MissingColumnError(f"The table has no column named {name}")
    return list({field.sql: field for field in fields}.values())


def resolve_field(df: DataFrame, name: str) -> Field:
    """Resolve a single name to a field."""
    return resolve_fields(df, [name])[0]


def get_fields_except(df: DataFrame, names: Iterable[str] = ()) -> list[Field]:
    """Return top-level fields not in ``names``, in schema order. Unknown names are ignored."""
    normalize = get_name_normalizer(df)
    excluded = {normalize(name) for name in names}
    return [
        _to_top_level_field(column)
        for column in df.schema
        if normalize(column.name) not in excluded
    ]


def get_name_normalizer(df: DataFrame) -> Callable[[str], str]:
    """Return a function that normalizes names according to the session's case sensitivity."""
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    return str if case_sensitive else str.lower


def make_unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it collides with no column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def check_name_collisions(
    passthrough_names: Iterable[str], reserved_names: Iterable[str]
) -> None:
    """Raise if a pass-through column collides with a reserved output column name."""
    reserved = {name.lower() for name in reserved_names}
    if collisions := [name for name in passthrough_names if name.lower() in reserved]:
        raise ColumnClashError(
            f"Rename the column {collisions[0]}: the result has one of that name"
        )


def field_name_at(fields: Iterable[Field], position: str) -> str:
    """Build SQL to look up a field name by index, so wide stages need only carry the index."""
    return f"{array(literal(field.name) for field in fields)}[{position}]"


def concat_names_where(conditions: Iterable[tuple[Field, str]]) -> str:
    """Build SQL for the comma-separated names of the fields whose condition is true."""
    names = (
        f"IF({condition}, {literal(field.name)}, NULL)"
        for field, condition in conditions
    )
    return f"concat_ws({', '.join([literal(','), *names])})"


def any_null(fields: Iterable[Field]) -> str:
    """Build a predicate that is true if any of the fields is null."""
    return any_of(f"{field.sql} IS NULL" for field in fields)


def count_null_fields(fields: Iterable[Field]) -> str:
    """Build SQL that counts the null fields in each row."""
    return total(f"int({field.sql} IS NULL)" for field in fields)


def _to_top_level_field(column: StructField) -> Field:
    return Field(column.name, column_path(column.name), column.dataType)


def _resolve_nested_field(
    dtype: DataType, path: list[str], normalize: Callable[[str], str]
) -> Field | None:
    resolved_path = []
    for segment in path:
        members = dtype.fields if isinstance(dtype, StructType) else []
        member = next(
            (m for m in members if normalize(m.name) == normalize(segment)), None
        )
        if member is None:
            return None
        resolved_path.append(member.name)
        dtype = member.dataType
    return Field(".".join(resolved_path), column_path(*resolved_path), dtype)


def _is_orderable(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _is_orderable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_is_orderable(member.dataType) for member in dtype)
    return not isinstance(dtype, MapType | VariantType)
