"""JSON object parsing that preserves value types.

``from_json`` returns ``7`` and ``"7"`` as the same string, and the variant functions reject the duplicate keys
and unquoted ``NaN`` that feeds send. As a workaround, a space is inserted after every quote before ``from_json``
runs. After a closing quote it is ignored; after an opening quote it marks the value as a string. Keys and values
parsed this way are called *marked*, and the ``json_*`` expressions decode them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    substr,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
)

_STRING_MARKER = " "
_MARKED_STRING_PATTERN = rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")'

# Escaped backslashes and quotes become Unicode escapes first, so every remaining quote opens or closes a string.
_MARKER_REPLACEMENTS = (
    (r"\\", r"\u005c"),
    (r"\"", r"\u0022"),
    ('"', f'"{_STRING_MARKER}'),
)

# The parser would accept +INF, +Infinity and -INF as numbers. A Unicode escape makes them valid only inside strings.
_INFINITY_ESCAPES = (("+I", r"+\u0049"), ("-INF", r"-\u0049NF"))


def with_json_fields(
    df: DataFrame,
    text: Column,
    keys: Sequence[str],
    output_col: str,
    field_type: str = "string",
) -> DataFrame:
    """Add struct ``output_col`` with the marked values of ``keys``; null unless ``text`` is a single JSON object.

    If ``field_type`` is ``array<string>``, each field is an array of marked values, or null if it is not an array.
    """
    schema = _struct_type(keys, field_type, _STRING_MARKER).replace(
        "<", "<end: string, ", 1
    )
    parsed_df = _with_parsed_object(df, text, schema, output_col)
    return parsed_df.withColumn(
        output_col,
        col(output_col).dropFields("end").cast(_struct_type(keys, field_type)),
    )


def with_json_entries(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add array ``output_col`` of marked ``key``/``value`` entries; null unless ``text`` is a single JSON object.

    Duplicate keys keep their last value.
    """
    keys = map_keys(output_col)
    entries = map_entries(output_col)
    count = size(output_col)
    last_per_key = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, count), entry.key
        ),
    )
    deduplicated = when(size(array_distinct(keys)) == count, entries).otherwise(
        last_per_key
    )
    return _with_parsed_object(df, text, "map<string,string>", output_col).withColumn(
        output_col, deduplicated
    )


def json_entry(entries: Column, key: str) -> Column:
    """Look up the marked value for ``key`` in an array produced by ``with_json_entries``."""
    return try_element_at(map_from_entries(entries), lit(f"{_STRING_MARKER}{key}"))


def json_fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a nested object as a struct of marked values. The fields are null for a non-object."""
    return from_json(value, _struct_type(keys, "string", _STRING_MARKER)).cast(
        _struct_type(keys, "string")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_string(value: Column) -> Column:
    """Return the content of a JSON string or key, or null for any other type."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def json_number(value: Column) -> Column:
    """Return an unquoted number as a double, or null for any other type. The parser quotes NaN and infinities."""
    return (
        when(value.startswith('"'), _remove_quotes(value))
        .when(~value.startswith(_STRING_MARKER), value)
        .try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Return an unquoted number with no fraction or exponent as a long, or null for anything else."""
    return when(~value.startswith(_STRING_MARKER), value.try_cast("long"))


def json_text(value: Column) -> Column:
    """Return the content of a string, a number in plain decimal notation, or compact JSON for anything else."""
    return (
        json_string(value)
        .when(
            substring(value, 1, 1).isin("{", "["),
            regexp_replace(value, _MARKED_STRING_PATTERN, '"$1'),
        )
        .when(value.contains("E"), _expand_scientific_notation(value))
        .otherwise(_remove_quotes(value))
    )


def _with_parsed_object(
    df: DataFrame, text: Column, object_schema: str, output_col: str
) -> DataFrame:
    for old, new in (*_MARKER_REPLACEMENTS, *_INFINITY_ESCAPES):
        text = replace(text, lit(old), lit(new))
    # from_json ignores trailing content and keeps parsing after a malformed string. In this envelope, trailing content
    # displaces the "end" sentinel, which marked text cannot produce, and a malformed string yields a corrupt record.
    envelope = concat(lit('{"values":['), text, lit(',{"end":""}]}'))
    schema = f"values array<{object_schema}>, corrupt string"
    parsed = from_json(
        envelope,
        schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"},
    )
    values, corrupt_record = (col(output_col)[field] for field in ("values", "corrupt"))
    is_valid = corrupt_record.isNull() & get(values, 1)["end"].isNotNull()
    # The generator blocks predicate pushdown, which would repeat the parse for every downstream filter.
    valid_value = explode_outer(when(is_valid, F.slice(values, 1, 1)))
    return df.withColumn(output_col, parsed).withColumn(output_col, valid_value)


def _struct_type(keys: Sequence[str], field_type: str, prefix: str = "") -> str:
    return f"struct<{', '.join(f'`{prefix}{key}`: {field_type}' for key in keys)}>"


def _remove_quotes(value: Column) -> Column:
    return replace(value, lit('"'))


def _expand_scientific_notation(number: Column) -> Column:
    """Rewrite the JVM's ``-1.25E-4`` as ``-0.000125`` and its ``1.0E7`` as ``10000000.0``."""
    digits = translate(substring_index(number, "E", 1), "-.", "")
    exponent = substring_index(number, "E", -1).try_cast("int")
    zero = lit("0")
    padded = concat(repeat(zero, -exponent), digits, repeat(zero, exponent))
    decimal_text = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return concat(
        regexp_extract(number, "^-?", 0),
        regexp_replace(decimal_text, r"(\.\d+?)0+$", "$1"),
    )
