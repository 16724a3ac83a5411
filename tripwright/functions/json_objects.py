"""Strict JSON parsing on top of `from_json`, which is too permissive on its own.

It accepts single quotes and unquoted NaN and ignores trailing content after the first value. Reading a
field as a string loses the difference between `12` and `"12"` and normalises `1.50` to `1.5`. These
functions take and return SQL strings, so they can be composed into one expression.
"""

from collections.abc import Callable, Mapping

STRING_MARKER = ":"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_STRING_TAIL_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Group 3 captures the colon before a string value. Repeating it after the opening quote inserts the marker.
_KEY_VALUE_PATTERN = (
    rf'("{_STRING_TAIL_PATTERN})(?:(\s*(:)\s*")({_STRING_TAIL_PATTERN}))?'
)
# Anchored at the end of the previous match. Captures the text up to the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)([\d-][\d.eE+-]*+)'
_NUMBER_MARKER = "~number as written~"


def parse_json_object(
    text: str, fields: Mapping[str, str] | None, func: Callable[[str], str]
) -> str:
    """Return SQL that yields `func(object)` if the text is exactly one JSON object matching `fields`, else null.

    The object is a struct with the schema in `fields` or, without `fields`, a map of all its keys to
    strings. It is parsed as the first element of an array whose second is a sentinel holding the text's
    checksum. Any trailing content after the object displaces the sentinel and fails validation.
    """
    checksum = f"string(xxhash64({text}))"
    envelope = (
        f"""concat('{{"items":[', {text}, ',{{"_seal":"', {checksum}, '"}}]}}')"""
    )
    fields_ddl = "".join(
        f"{key}:{data_type}," for key, data_type in (fields or {}).items()
    )
    item_type = f"struct<{fields_ddl}_seal:string>" if fields else "map<string,string>"
    is_valid = f"parsed.fault IS NULL AND get(parsed.items, 1)['_seal'] = {checksum} AND get(parsed.items, 0) IS NOT NULL"
    return f"""transform(
        array(from_json({envelope}, 'items array<{item_type}>, fault string', {_STRICT_JSON_OPTIONS})),
        parsed -> CASE WHEN {is_valid} THEN {func("parsed.items[0]")} END)[0]"""


def mark_string_values(text: str) -> str:
    """Prefix every JSON string that is the value of a key with `STRING_MARKER`."""
    return f"regexp_replace({text}, r'{_KEY_VALUE_PATTERN}', '$1$2$3$4')"


def quote_numbers(text: str) -> str:
    """Convert every JSON number to a marker-delimited string, so that parsing preserves its original formatting."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')"""


def unquote_numbers(value: str) -> str:
    """Undo `quote_numbers` in a value that was read as a string."""
    return f"""regexp_replace({value}, '"?{_NUMBER_MARKER}(.+?){_NUMBER_MARKER}"?', '$1')"""


def json_type(marked_value: str) -> str:
    """Infer the JSON type of a value that was read as a string after `mark_string_values`."""
    return f"""CASE coalesce(left({marked_value}, 1), 'n')
        WHEN 'n' THEN 'null' WHEN '{STRING_MARKER}' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
