"""Classify raw API responses and strictly parse their JSON bodies.

By default, `from_json` ignores trailing text after the first value and cannot distinguish malformed JSON from
a type mismatch. This module parses members as variants, which accept any JSON value, and casts them afterwards.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    left,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.market import QUOTA_MESSAGE, QUOTA_STATUS

OK, QUOTA, ERROR = "ok", "quota", "error"
MIN_ERROR_STATUS = 400

# Randomized so that a response body cannot spoof the envelope it is parsed in.
_SENTINEL = f"mark_{secrets.token_hex(8)}"
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def response_outcome(
    status: ColumnOrName = "status", body: ColumnOrName = "body"
) -> Column:
    """Classify a response as `ok` (status below 400), `quota` (API key quota exhausted) or `error`."""
    status = as_column(status)
    is_quota_exceeded = (status == QUOTA_STATUS) & as_column(body).contains(
        QUOTA_MESSAGE
    )
    return (
        when(status < MIN_ERROR_STATUS, OK)
        .when(is_quota_exceeded, QUOTA)
        .otherwise(ERROR)
    )


def successful_response_body(
    status: ColumnOrName = "status", body: ColumnOrName = "body"
) -> Column:
    """Return the body of a successful response, or null otherwise so that error pages are never parsed."""
    return when(as_column(status) < MIN_ERROR_STATUS, as_column(body))


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants for the session, keeping the last value. Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_sentinel(
    text: ColumnOrName, schema: StructType | MapType | VariantType
) -> Column:
    """Parse `text` as the first element of a JSON array, followed by a sentinel. See `extract_valid_object`."""
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL, StringType())])
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":"{_SENTINEL}"}}]}}')
    )
    envelope_schema = StructType(
        [
            StructField(_SENTINEL, ArrayType(schema)),
            StructField("unparsed", StringType()),
        ]
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON)


def extract_valid_object(envelope: Column) -> Column:
    """Return the parsed value if the input was valid JSON directly followed by the sentinel, otherwise null."""
    items = envelope[_SENTINEL]
    is_valid = envelope["unparsed"].isNull() & get(items, 1).cast("string").contains(
        _SENTINEL
    )
    return when(is_valid, items[0])


def to_variant_schema(schema: StructType) -> StructType:
    """Build the schema for parsing a payload: keep string fields and convert all others to variants."""
    return StructType(
        [
            (
                field
                if field.dataType == StringType()
                else StructField(field.name, VariantType())
            )
            for field in schema
        ]
    )


def json_fields(members: Column, schema: StructType) -> list[Column]:
    """Cast each parsed member to its declared type. Members with a mismatched JSON type become null."""
    return [
        _cast_variant(members[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def parse_object_members(text: ColumnOrName) -> Column:
    """Parse `text` as a map of variants, wrapped in the envelope that `member_entries` expects."""
    return parse_with_sentinel(text, MapType(StringType(), VariantType()))


def member_entries(envelope: Column) -> Column:
    """Return the top-level `key`/`value` entries in order, or null if the input is not a single JSON object."""
    return map_entries(extract_valid_object(envelope))


def get_member(
    entries: Column, field: StructField, ignore_case: bool, quoted_numbers: bool
) -> Column:
    """Return the last member matching the field name, as a variant.

    With `ignore_case`, matching is case-insensitive for ASCII letters only. With `quoted_numbers`, a string
    that is exactly a JSON number is parsed as a number if the field is numeric.
    """

    def key_matches(entry: Column) -> Column:
        return (
            entry["key"].rlike(rf"(?i)\A\Q{field.name}\E\z")
            if ignore_case
            else entry["key"] == field.name
        )

    member = try_element_at(F.filter(entries, key_matches), lit(-1))["value"]
    return (
        _unquote_number(member)
        if quoted_numbers and field.dataType in (DoubleType(), LongType())
        else member
    )


def cast_member(
    member: Column, data_type: DataType, quoted_numbers: bool = False
) -> Column:
    """Cast a variant to `data_type`, returning null on failure. `quoted_numbers` applies to nested object values."""
    return (
        member.try_cast("string")
        if data_type == StringType()
        else _cast_variant(member, data_type, quoted_numbers)
    )


def json_type(value: ColumnOrName) -> Column:
    """Infer the JSON type of a variant from the first character of its serialized form."""
    first_character = left(coalesce(to_json(value), lit("null")), lit(1))
    type_map = create_map(
        *(lit(text) for entry in _TYPE_BY_FIRST_CHARACTER.items() for text in entry)
    )
    return coalesce(try_element_at(type_map, first_character), lit("number"))


def _unquote_number(member: Column) -> Column:
    text = member.try_cast("string")
    return when(
        (json_type(member) == "string") & text.rlike(_JSON_NUMBER), try_parse_json(text)
    ).otherwise(member)


def _cast_variant(
    member: Column, data_type: DataType, quoted_numbers: bool = False
) -> Column:
    match data_type:
        case StringType():
            return member
        case DoubleType():
            # A quoted number keeps its quotes when serialized to JSON, so it casts to null.
            return to_json(member).try_cast("double")
        case LongType():
            return when(
                schema_of_variant(member) == "BIGINT", member.try_cast("bigint")
            )
        case ArrayType(elementType=StructType(fields=[key, value])):
            normalize = _unquote_number if quoted_numbers else as_column
            return transform(
                map_entries(member.try_cast("map<string,variant>")),
                lambda entry: struct(
                    entry["key"].alias(key.name),
                    _cast_variant(normalize(entry["value"]), value.dataType).alias(
                        value.name
                    ),
                ),
            )
    raise TypeError(f"no JSON decoding for {data_type.simpleString()}")
