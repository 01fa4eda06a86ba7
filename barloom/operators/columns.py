"""DataFrame column operators: renaming, casting and schema enforcement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from barloom.errors import SchemaError
from barloom.functions import fields
from barloom.functions.json_values import cast_variant
from barloom.functions.rules import quoted

Casts = Mapping[str, Sequence[str]]
"""Source column -> (new name, field format or Spark type)."""

_NESTED_TYPES = (ArrayType, MapType, StructType)


def cast_and_rename(rows: DataFrame, casts: Casts) -> DataFrame:
    """Cast and rename columns according to ``casts``, preserving column order. Values that fail to cast become null.

    Strings are parsed as JSON when the target is an array, map or struct. Entries for missing columns are ignored.
    """

    def convert_field(field: StructField) -> Column:
        column = col(quoted(field.name))
        if field.name not in casts:
            return column
        name, type_spec = casts[field.name]
        return _convert(column, field.dataType, type_spec).alias(name)

    return rows.select(*map(convert_field, rows.schema))


def _convert(column: Column, source_type: DataType, type_spec: str) -> Column:
    if type_spec in fields.FIELD_PARSERS:
        return fields.FIELD_PARSERS[type_spec](column)
    target_type = DataType.fromDDL(type_spec)
    if isinstance(source_type, VariantType):
        return cast_variant(column, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, _NESTED_TYPES):
        return from_json(column, target_type)
    return column.try_cast(target_type)


def enforce_schema(
    rows: DataFrame, schema: StructType, *, strict: bool = True, what: str = "input"
) -> DataFrame:
    """Return exactly the columns of ``schema``, in schema order.

    Strict mode raises ``SchemaError`` on missing or extra columns. Lenient mode adds missing columns as typed nulls
    and drops extra ones. A type mismatch raises in both modes.
    """
    actual = dict(rows.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mistyped = [
        f"{name} ({actual[name]}, not {dtype})"
        for name, dtype in expected.items()
        if actual.get(name, dtype) != dtype
    ]
    violations = {"mistyped": mistyped}
    if strict:
        violations |= {
            "missing": sorted(expected.keys() - actual.keys()),
            "extra": sorted(actual.keys() - expected.keys()),
        }
    if errors := [
        f"{kind} columns {names}" for kind, names in violations.items() if names
    ]:
        raise SchemaError(f"{what}: {'; '.join(errors)}")
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in actual
    }
    return (rows.withColumns(missing_cols) if missing_cols else rows).selectExpr(
        *map(quoted, expected)
    )


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed fields, without recomputing them.

    Predicate pushdown moves a plain ``where`` below the projection, inlining a column's expression at every reference.
    Exploding an array that is non-null only for matching rows gives the same result and stays above the projection.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def explode_structs(*structs: Column) -> Column:
    """Return a generator column that emits one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def with_constants(rows: DataFrame, **values: object) -> DataFrame:
    """Add or replace columns with literal values."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})
