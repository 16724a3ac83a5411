"""Decode JSON dongle messages from files or the queue into typed pings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import evaluate_once
from tripwright.functions.json_objects import (
    STRING_MARKER,
    parse_json_object,
    json_type,
    mark_string_values,
    quote_numbers,
    unquote_numbers,
)
from tripwright.schema import MESSAGE_KEYS, NUMERIC_FIELDS, PING_FIELDS, TEXT_FIELDS
from tripwright.sources.tables import read_table

# The only string values allowed in a numeric field.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def _json_field_types(numeric_type: str) -> dict[str, str]:
    return dict.fromkeys(TEXT_FIELDS.values(), "string") | dict.fromkeys(
        NUMERIC_FIELDS.values(), numeric_type
    )


def _ping_struct_sql(message: str, text: str = "{}", number: str = "{}") -> str:
    """Build SQL that maps a parsed message to a ping struct, applying the `text` or `number` template to each value."""
    values = {name: f"{message}.{MESSAGE_KEYS[name]}" for name in PING_FIELDS}
    fields = (
        f"{(text if name in TEXT_FIELDS else number).format(value)} AS {name}"
        for name, value in values.items()
    )
    return f"struct({', '.join(fields)})"


def _unambiguous_ping_sql(message: str) -> str:
    """Like `_ping_struct_sql`, but evaluates to null if the parser may have reformatted a number in a text field."""
    text_cols = ", ".join(f"{message}.{key}" for key in TEXT_FIELDS.values())
    may_be_reformatted = (
        rf"""concat_ws(' ', '', {text_cols}, '') RLIKE r' (?:["\[{{]|[\d.E-]++ )'"""
    )
    return f"if({may_be_reformatted}, NULL, {_ping_struct_sql(message)})"


def _verbatim_ping_sql(message: str) -> str:
    """Like `_ping_struct_sql`, but for a message whose fields were parsed as strings after `quote_numbers`."""
    return _ping_struct_sql(
        message,
        text=unquote_numbers("{}"),
        number=f"try_cast({unquote_numbers('{}')} AS double)",
    )


def _numeric_fields_valid_sql(marked: str) -> str:
    numeric_cols = ", ".join(f"{marked}.{key}" for key in NUMERIC_FIELDS.values())
    allowed_literals = ", ".join(
        f"'{STRING_MARKER}{text}'" for text in NON_FINITE_LITERALS
    )
    return f"forall(array({numeric_cols}), value -> {json_type('value')} IN ('number', 'null') OR value IN ({allowed_literals}))"


def _parse_ping(line_col: str) -> Column:
    """Parse a JSON line into a ping struct, or null if corrupt. Only lines with unexpected value types are reparsed."""
    ends_with_brace = rf"{line_col} RLIKE r'\}}\s*\z'"
    return F.expr(
        f"""coalesce(
            {parse_json_object(line_col, _json_field_types("double"), _unambiguous_ping_sql)},
            CASE WHEN {ends_with_brace} AND {parse_json_object(mark_string_values(line_col), _json_field_types("string"), _numeric_fields_valid_sql)}
                 THEN {parse_json_object(quote_numbers(line_col), _json_field_types("string"), _verbatim_ping_sql)} END)"""
    )


def is_blank() -> Column:
    """Return whether `body` is null or contains only spaces, tabs and line breaks."""
    return F.col("body").isNull() | ~F.col("body").rlike(r"[^ \t\r\n]")


def body_as_line() -> Column:
    """Return `body` with line breaks replaced by spaces."""
    return F.expr("replace(replace(body, chr(10), ' '), chr(13), ' ')")


def decode(messages: DataFrame) -> DataFrame:
    """Parse `body` and add the 16 ping fields plus a `corrupt` flag. The fields are all null for corrupt rows.

    Only top-level keys are matched, case-sensitively. Unknown keys are ignored, and duplicate keys take
    the last value. A body is corrupt unless it is a single JSON object whose numeric fields contain
    numbers, null or one of `NON_FINITE_LITERALS`. A non-string value in a text field is returned as
    JSON text, with numbers in their original formatting.
    """
    parsed = messages.withColumn("_line", body_as_line()).withColumn(
        "_ping", evaluate_once(_parse_ping("_line"))
    )
    return parsed.selectExpr(*messages.columns, "_ping.*", "_ping IS NULL AS corrupt")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read typed pings from a JSON Lines file or folder, without schema inference or validation.

    Blank lines are skipped. A corrupt line is kept as a row with only `corrupt_record` set.
    """
    lines = spark.read.text(path).selectExpr("value AS body").where(~is_blank())
    return decode(lines).selectExpr(
        *PING_FIELDS, "if(corrupt, body, NULL) AS corrupt_record"
    )


def typed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `message_id` and the 16 typed fields of every decodable stored queue message, without validation."""
    messages = read_table(spark, data_dir, "ping_messages")
    return decode(messages).where("NOT corrupt").select("message_id", *PING_FIELDS)
