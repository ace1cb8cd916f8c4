"""Strict parsing of JSON bodies, CSV lines and numbers using Spark's built-in parsers and regular expressions.

Fields are parsed as strings and cast afterwards, so one malformed value does not invalidate the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'


def _string_struct_ddl(fields: Sequence[str]) -> str:
    return f"STRUCT<{', '.join(f'`{field}`: STRING' for field in fields)}>"


def _strict_json_sql(
    text: str, value_type: str, wrapper: tuple[str, str], unwrap_template: str
) -> str:
    """Build SQL that parses ``text``, yielding null unless it is exactly one well-formed JSON value of ``value_type``.

    Spark's parsers ignore anything after the first value. To detect trailing content, the input is parsed as the
    middle element of an array, between two sentinels. Each sentinel is the input's own hash, which the input cannot
    forge, enclosed in ``wrapper`` to match the value type. Trailing content then fails the parse, adds an element or
    displaces a sentinel.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped_sentinel = f"""'{wrapper[0]}"', {sentinel}, '"{wrapper[1]}'"""
    envelope = f"""concat('{{"content":[', {wrapped_sentinel}, ',', {text}, ',', {wrapped_sentinel}, ']}}')"""
    parsed = f"from_json({envelope}, 'STRUCT<content: ARRAY<{value_type}>, damage: STRING>', {_STRICT_JSON_OPTIONS})"
    sentinels_match = " AND ".join(
        f"{unwrap_template.format(f'get(doc.content, {index})')} = {sentinel}"
        for index in (0, 2)
    )
    is_valid = f"doc.damage IS NULL AND size(doc.content) = 3 AND {sentinels_match}"
    return f"transform(array({parsed}), doc -> IF({is_valid}, doc.content[1], NULL))[0]"


def parse_json_object(text: str, fields: Sequence[str]) -> Column:
    """Parse the top-level ``fields`` of a JSON object into a struct of strings. Returns null for any other input."""
    return expr(
        _strict_json_sql(
            text,
            _string_struct_ddl(fields),
            (f'{{"{fields[0]}":', "}"),
            f"{{}}.`{fields[0]}`",
        )
    )


def parse_json_array(text: str, fields: Sequence[str]) -> Column:
    """Parse a JSON array into an array of structs of strings. Returns null for any other input.

    Non-object elements become nulls, preserving positions. ``from_json`` cannot parse arrays that mix objects with
    other values, so those fall back to per-element parsing. A string containing JSON could then be mistaken for an
    object, so element types are checked against a copy of the array with all string literals emptied.
    """
    item_type = _string_struct_ddl(fields)
    object_array = _strict_json_sql(
        text,
        f"ARRAY<{item_type}>",
        (f'[{{"{fields[0]}":', "}]"),
        f"get({{}}, 0).`{fields[0]}`",
    )
    raw_elements = _strict_json_sql(text, "ARRAY<STRING>", ("[", "]"), "get({}, 0)")
    masked_elements = f"""from_json(regexp_replace({text}, r'{_JSON_STRING_PATTERN}', '""'), 'ARRAY<STRING>')"""
    parse_element = f"(element, outline) -> IF(startswith(outline, '{{'), from_json(element, '{item_type}'), NULL)"
    return expr(
        f"coalesce({object_array}, zip_with({raw_elements}, {masked_elements}, {parse_element}))"
    )


def number(text: str) -> Column:
    """Parse decimal or scientific notation as a double. Unlike a cast, returns null for ``NaN`` and ``Infinity``."""
    return expr(
        rf"IF({text} RLIKE r'^\s*[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?\s*$', double({text}), NULL)"
    )


def parse_integer(text: str) -> Column:
    """Parse an integer such as ``12`` or ``12.0`` as a bigint. Returns null for any other input."""
    without_zero_fraction = rf"regexp_extract({text}, r'^(-?\d+)\.0+$', 1)"
    return expr(
        f"coalesce(try_cast({text} AS BIGINT), try_cast({without_zero_fraction} AS BIGINT))"
    )


def _unquote_field_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return rf"IF({field} RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z', {unquoted}, {field})"


def is_valid_csv_record(line: str, num_fields: int | None = None) -> Column:
    """Check that every quoted field ends with its closing quote and that the field count is ``num_fields``, if given."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return expr(
        rf"{line} RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){quantifier}\z'"
    )


def parse_csv_fields(line: str) -> Column:
    """Split a well-formed CSV line into unquoted, untrimmed fields. Backslash is not an escape character."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), r',({_CSV_FIELD_PATTERN})', 1)"
    )
    return expr(f"transform({raw_fields}, field -> {_unquote_field_sql('field')})")


def first_csv_field(line: str) -> Column:
    """Extract the first CSV field, unquoted but not trimmed, even if the rest of the line is malformed."""
    return expr(
        _unquote_field_sql(
            rf"regexp_extract({line}, r'\A({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)', 1)"
        )
    )
