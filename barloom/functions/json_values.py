"""Strict JSON parsing without type coercion. Values that do not match the target type parse as null."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    json_array_length,
    lit,
    map_values,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from barloom.schemas import BOOLEAN, columns_of_type, schema

_VARIANT_TYPE = VariantType()
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(json_text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants. Return null unless the entire input is one JSON object."""
    # from_json returns partial results on error. A trailing sentinel field confirms that parsing reached the end.
    wrapped = concat(lit('{"members":'), json_text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped,
        schema(
            members=schema(**columns_of_type(_VARIANT_TYPE, field_names)),
            complete=BOOLEAN,
        ),
        _STRICT_JSON_OPTIONS,
    )
    # Reject trailing fields after the object: they are valid inside the wrapper object, but not inside an array.
    is_single_value = json_array_length(concat(lit("["), json_text, lit("]"))) == 1
    return get(
        F.filter(
            array(parsed), lambda document: document["complete"] & is_single_value
        ),
        0,
    )["members"]


def cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to ``target_type``, returning null on a type mismatch at any nesting level."""
    return when(_matches_type(value, target_type), value.try_cast(target_type))


def _matches_type(value: Column, target_type: DataType) -> Column:
    json_text = to_json(value)
    if isinstance(target_type, ArrayType):
        items = value.try_cast(ArrayType(_VARIANT_TYPE))
        is_match = forall(
            items, lambda item: _matches_type(item, target_type.elementType)
        )
    elif isinstance(target_type, MapType):
        items = map_values(value.try_cast(MapType(StringType(), _VARIANT_TYPE)))
        is_match = forall(
            items, lambda item: _matches_type(item, target_type.valueType)
        )
    elif isinstance(target_type, StructType):
        fields = value.try_cast(
            schema(**columns_of_type(_VARIANT_TYPE, target_type.names))
        )
        is_match = reduce(
            operator.and_,
            [_matches_type(fields[f.name], f.dataType) for f in target_type],
            fields.isNotNull(),
        )
    elif isinstance(target_type, BooleanType):
        is_match = json_text.isin("true", "false")
    elif isinstance(target_type, NumericType):
        pattern = (
            r"\A-?[0-9]+\z" if isinstance(target_type, IntegralType) else r"\A-?[0-9]"
        )
        is_match = json_text.rlike(pattern) & value.try_cast(target_type).isNotNull()
    else:
        is_match = json_text.startswith('"') & value.try_cast(target_type).isNotNull()
    return value.isNull() | is_variant_null(value) | is_match
