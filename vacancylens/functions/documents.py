"""Strict JSON parsing: malformed documents are rejected, never partially parsed. Duplicate keys use the last value."""

import secrets
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from vacancylens.functions.values import ColumnOrName, to_column, evaluate_once
from vacancylens.schemas import BOOLEAN, STRING, STRING_ARRAY, build_struct

# Randomly generated for each application, so it cannot collide with stored data.
_SENTINEL_KEY = f"_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Spark's parser rejects longer keys, and the limit is not configurable.
_MAX_KEY_LENGTH = 50_000
_JSON_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_OR_STRING = (
    rf'"(?:{_JSON_CHARACTER}{{1000,}}+(?="\s*+:)|((?:[^"\\]++|\\.)*+))"'
)


def parse_json(text: ColumnOrName, schema: StructType | ArrayType) -> Column:
    """Parse a JSON object or string array, returning null unless the text is exactly one such value.

    String fields accept any JSON value and store it as JSON text; ``parse_typed`` is stricter. Unknown
    fields are skipped regardless of size or nesting depth.

    On its own, ``from_json`` returns partial results for corrupt records and ignores content after the
    first value. Wrapping the text in an array with a trailing sentinel element detects both cases.
    """
    is_object = isinstance(schema, StructType)
    sentinel_json = (
        f'{{"{_SENTINEL_KEY}":true}}' if is_object else f'["{_SENTINEL_KEY}"]'
    )
    element_schema = (
        build_struct(schema, **{_SENTINEL_KEY: BOOLEAN}) if is_object else schema
    )

    def unwrap(parsed: Column) -> Column:
        value = get(parsed[_SENTINEL_KEY], 0)
        sentinel = get(parsed[_SENTINEL_KEY], 1)
        is_valid = parsed["damaged"].isNull() & (
            sentinel[_SENTINEL_KEY] if is_object else get(sentinel, 0) == _SENTINEL_KEY
        )
        return when(is_valid, value.dropFields(_SENTINEL_KEY) if is_object else value)

    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['),
        _blank_long_keys(to_column(text)),
        lit(f",{sentinel_json}]}}"),
    )
    return evaluate_once(
        from_json(
            wrapped,
            build_struct(**{_SENTINEL_KEY: ArrayType(element_schema)}, damaged=STRING),
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def parse_typed(text: ColumnOrName, schema: StructType) -> Column:
    """Parse in a single pass like ``parse_json``, but return null if a string field is neither a string nor null.

    Each string field gets a guard field that rejects other types, and keys with such values are renamed
    to their guard field. The guard fields remain in the result as nulls, so select fields by name.
    """
    guarded_schema = _map_text_fields(
        schema, lambda name: {name: STRING, name + _SENTINEL_KEY: BinaryType()}
    )
    return parse_json(
        regexp_replace(
            text, _keys(_iter_text_fields(schema), '[^"n]'), f'"$1{_SENTINEL_KEY}"'
        ),
        guarded_schema,
    )


def parse_leniently(text: ColumnOrName, schema: StructType) -> Column:
    """Parse any well-formed JSON object, given a schema of structs and struct arrays with string fields.

    A non-array value in an array field becomes null, and a non-object value in a struct field has no
    fields. Only documents with such type mismatches are reparsed, one nested object at a time. Spark
    cannot copy JSON nested more than 1,000 levels deep; a document that requires this fails the job.
    """
    array_fields = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    # Tag the keys so that a string containing serialized JSON is not mistaken for an object.
    tagged_json = regexp_replace(
        text, _keys(_iter_text_fields(schema)), f'"$1{_SENTINEL_KEY}"'
    )
    tagged_json = regexp_replace(
        tagged_json, _keys(array_fields, r"[^\[]"), '$0:null,""'
    )

    def parse_field(raw: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return transform(
                raw, lambda element: parse_field(element, data_type.elementType)
            )
        return from_json(
            raw,
            _map_text_fields(data_type, lambda name: {name + _SENTINEL_KEY: STRING}),
            _STRICT_JSON_OPTIONS,
        ).cast(data_type)

    def parse_all_fields(raw: Column) -> Column:
        return when(
            raw.isNotNull(),
            struct(
                *(parse_field(raw[f.name], f.dataType).alias(f.name) for f in schema)
            ),
        )

    raw_fields = parse_json(
        tagged_json,
        build_struct(
            **{
                name: STRING_ARRAY if name in array_fields else STRING
                for name in schema.names
            }
        ),
    )
    reparsed = coalesce(
        evaluate_once(raw_fields, parse_all_fields),
        raise_error("a well-formed document is nested too deeply"),
    )
    is_well_formed = parse_json(
        text, build_struct(**{f"{_SENTINEL_KEY}_": BOOLEAN})
    ).isNotNull()
    return coalesce(parse_json(text, schema), when(is_well_formed, reparsed))


def _keys(names: Iterable[str], value_prefix: str = "") -> str:
    """Build a regex matching the keys, literal or Unicode-escaped, whose value starts with ``value_prefix``."""
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf'"(?=[^"]*+"\s*+:\s*+{value_prefix})({"|".join(key_patterns)})"'


def _blank_long_keys(text: Column) -> Column:
    """Replace oversized keys with empty keys. They are unknown fields either way."""

    def blank_keys(value: Column) -> Column:
        may_have_long_key = (octet_length(value) > _MAX_KEY_LENGTH) & value.rlike(
            '"[^"]{1000}'
        )
        return when(
            may_have_long_key, regexp_replace(value, _LONG_KEY_OR_STRING, '"$1"')
        ).otherwise(value)

    return evaluate_once(text, blank_keys)


def _iter_text_fields(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _iter_text_fields(schema.elementType)
    if isinstance(schema, StructType):
        for field in schema:
            yield from (
                [field.name]
                if field.dataType == STRING
                else _iter_text_fields(field.dataType)
            )


def _map_text_fields(
    schema: DataType, map_field: Callable[[str], dict[str, DataType]]
) -> DataType:
    if isinstance(schema, ArrayType):
        return ArrayType(_map_text_fields(schema.elementType, map_field))
    if not isinstance(schema, StructType):
        return schema
    fields = {}
    for name, data_type in ((field.name, field.dataType) for field in schema):
        fields |= (
            map_field(name)
            if data_type == STRING
            else {name: _map_text_fields(data_type, map_field)}
        )
    return build_struct(**fields)
