"""Strict JSON parsing into records of unknown schema, and typed access to their fields.

A *record* is a ``map<string, variant>``. It preserves each field's original name and JSON type, so
files with different schemas can be read in one scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    concat,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    when,
    zip_with,
)

from newsmill.functions.times import from_epoch_seconds, parse_time

_ENVELOPE = "records array<map<string, variant>>, closed boolean, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_array(text: Column, verbatim_fields: Sequence[str] = ()) -> Column:
    """Parse a JSON array of objects into records. Return null for any other input.

    ``verbatim_fields`` names the fields whose source text must be preserved. A variant would drop
    the trailing zero of ``1.50`` and sort an object's keys, so in these fields such values are
    stored as strings containing their JSON text.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in an envelope whose last field is parsed only if nothing follows the array.
    """
    envelope = concat(lit('{"records":'), text, lit(',"closed":true}'))

    def extract_records(parsed: Column) -> Column:
        records = parsed["records"]
        is_valid = (
            parsed["closed"] & isnull(parsed["unreadable"]) & forall(records, isnotnull)
        )
        return when(
            is_valid,
            (
                _restore_verbatim_fields(records, text, verbatim_fields)
                if verbatim_fields
                else records
            ),
        )

    # Bind the result to a lambda variable so that repeated references parse the text only once.
    return transform(
        array(from_json(envelope, _ENVELOPE, _STRICT_JSON_OPTIONS)), extract_records
    )[0]


def parse_object(text: Column, verbatim_fields: Sequence[str] = ()) -> Column:
    """Parse exactly one JSON object into a record. Return null for any other input."""
    records = parse_array(concat(lit("["), text, lit("]")), verbatim_fields)
    return transform(array(records), lambda parsed: when(size(parsed) == 1, parsed[0]))[
        0
    ]


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    first_char = substring(to_json(value), 1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def as_text(value: Column) -> Column:
    """Return strings and nulls unchanged, and any other value as its JSON text."""
    return value.cast("string")


def as_id(value: Column) -> Column:
    """Cast a 64-bit integer or its string representation to bigint. Return null otherwise."""
    text = as_text(value)
    is_integer = schema_of_variant(value).isin("BIGINT", "STRING") & text.rlike(
        r"\A-?\d+\z"
    )
    return when(is_integer, text.try_cast("bigint"))


def as_time(value: Column) -> Column:
    """Convert a timestamp string or integer epoch seconds to a timestamp. Return null otherwise."""
    is_integer = schema_of_variant(value) == "BIGINT"
    return when(is_integer, from_epoch_seconds(value.try_cast("bigint"))).otherwise(
        parse_time(as_text(value))
    )


def find_first_name_match(field_names: Column, candidates: Sequence[str]) -> Column:
    """Return the first candidate present in the ``field_names`` array, ignoring case, or null.

    The result uses the casing from ``field_names``. If several case variants match, the
    lexicographically smallest is returned.
    """
    priority_order = lit([name.lower() for name in candidates])

    def with_rank(name: Column) -> Column:
        return struct(
            array_position(priority_order, lower(name)).alias("rank"),
            name.alias("name"),
        )

    return array_min(
        F.filter(transform(field_names, with_rank), lambda entry: entry["rank"] > 0)
    )["name"]


def resolve_field_name(record: Column, name: Column) -> Column:
    """Return the record key matching ``name`` exactly, else case-insensitively, else null."""
    matching_keys = F.filter(map_keys(record), lambda key: lower(key) == lower(name))
    return when(record[name].isNotNull(), name).otherwise(array_min(matching_keys))


def _restore_verbatim_fields(
    records: Column, text: Column, field_names: Sequence[str]
) -> Column:
    """Restore the source JSON text of the named fields.

    Few inputs contain a value that variant encoding would alter, and only those are parsed again.
    """
    key_pattern = rf'("(?:{"|".join(map(re.escape, field_names))})"\s*+:\s*+)'
    with_quoted_numbers = regexp_replace(
        text, key_pattern + r"(-?\d[-+.\deE]*+)", '$1"$2"'
    )
    raw_records = from_json(with_quoted_numbers, "array<map<string, string>>")

    def restore_record(record: Column, raw_record: Column) -> Column:
        def restore_value(name: Column, value: Column) -> Column:
            return coalesce(
                when(name.isin(*field_names), raw_record[name].cast("variant")), value
            )

        return transform_values(record, restore_value)

    needs_reparse = text.rlike(key_pattern + r"(?:[\[{]|-0|-?\d++[.eE]|-?\d{19})")
    return when(
        needs_reparse, zip_with(records, raw_records, restore_record)
    ).otherwise(records)
