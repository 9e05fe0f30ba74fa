"""Infer typed columns for dump fields that are not in the article schema."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    explode,
    lower,
    map_filter,
    parse_json,
    schema_of_variant_agg,
    to_json,
    transform_values,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from newsmill.schema import ALIASES, CLEANED_COLUMNS, TIME_FIELDS
from newsmill.sources.dumps import TEXT_FIELDS

_RESERVED_COLUMNS = {*CLEANED_COLUMNS, *ALIASES, "year", "quarter", "month"}


def extras_as_json(record: Column) -> Column:
    """Return a map of field name to JSON string, excluding article fields and time fields."""
    time_fields = [name.lower() for name in TIME_FIELDS]
    extras = map_filter(
        record,
        lambda name, _: ~name.isin("id", *TEXT_FIELDS) & ~lower(name).isin(time_fields),
    )
    return transform_values(extras, lambda _, value: to_json(value))


def infer_types(df: DataFrame, extras: Column) -> dict[str, DataType]:
    """Infer a common type for each field in a column produced by :func:`extras_as_json`.

    Object schemas are merged. Fields with conflicting types or only nulls fall back to string.
    """
    entries = df.select(explode(extras))
    schemas = entries.groupBy("key").agg(schema_of_variant_agg(parse_json("value")))

    def parse_schema(schema: str) -> DataType:
        return DataType.fromDDL(
            re.sub("(`[^`]*`)|OBJECT<", lambda m: m[1] or "STRUCT<", schema)
        )

    return {
        name: _to_storable_type(parse_schema(schema))
        for name, schema in sorted(schemas.collect())
    }


def typed_columns(
    extras: Column, types: Mapping[str, DataType], existing_schema: StructType
) -> list[Column]:
    """Return a typed column per field, adding a suffix (``_2``, ``_3``, ...) if its name collides.

    A name collides if it is reserved by the lake zones, differs from another field only in case, or
    appears in ``existing_schema`` with an incompatible type.
    """
    existing_types = {field.name.lower(): field.dataType for field in existing_schema}
    used_names, columns = set(_RESERVED_COLUMNS), []
    for field, data_type in types.items():
        name = next(
            name
            for name in chain(filter(None, [field]), (f"{field}_{n}" for n in count(2)))
            if name.lower() not in used_names
            and _can_merge_types(existing_types.get(name.lower()), data_type)
        )
        used_names.add(name.lower())
        columns.append(parse_json(extras[field]).cast(data_type).alias(name))
    return columns


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        # Parquet cannot store empty structs, and Spark rejects field names that differ only in case.
        case StructType() if (
            0 < len(data_type) == len({name.lower() for name in data_type.names})
        ):
            return StructType(
                [StructField(f.name, _to_storable_type(f.dataType)) for f in data_type]
            )
        case StructType() | VariantType() | NullType():
            return StringType()
        case DecimalType():
            return DoubleType()
    return data_type


def _can_merge_types(existing: DataType | None, new: DataType) -> bool:
    """Return whether files written with these two types can be read with a merged schema."""
    if isinstance(existing, ArrayType) and isinstance(new, ArrayType):
        return _can_merge_types(existing.elementType, new.elementType)
    if isinstance(existing, StructType) and isinstance(new, StructType):
        field_types = {field.name.lower(): field.dataType for field in existing}
        return all(
            _can_merge_types(field_types.get(field.name.lower()), field.dataType)
            for field in new
        )
    return existing is None or existing == new
