"""Strict JSON parsing on top of ``from_json``.

``from_json`` ignores trailing content after the first value and coerces any value to fit a string
field. Fields whose JSON type matters are therefore declared as ``variant`` and extracted here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    rlike,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

CORRUPT_RECORD_COLUMN = "_mismatch"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def is_single_json_object(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one complete JSON object; never null."""
    # Parse the text as the first element of an array, followed by a sentinel holding its hash.
    # The text cannot forge its own hash, so a sentinel at index 1 rules out trailing content.
    checksum = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"_seal":"'), checksum, lit('"}]'))
    parsed = from_json(json_array, "array<struct<_seal: string>>", _OPTIONS)
    has_sentinel = get(parsed["_seal"], 1) == checksum
    return coalesce(rlike(text, lit(r"\A\s*\{")) & has_sentinel, lit(False))


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse ``text`` into the fields of ``schema`` plus ``CORRUPT_RECORD_COLUMN``.

    The corrupt record column is null unless a field's type does not match the schema.
    """
    return from_json(text, f"{schema}, {CORRUPT_RECORD_COLUMN} string", _OPTIONS)


def as_string(value: Column | str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def is_object(value: Column | str) -> Column:
    """Return whether a variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def get_field(value: Column | str, name: str) -> Column:
    """Extract the field ``name`` from a JSON object as a variant."""
    return try_variant_get(value, f"$['{name}']", "variant")
