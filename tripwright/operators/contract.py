"""Validate pings against the message contract and assign rejection reasons."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.evaluation import evaluate_once
from tripwright.functions.geo import is_valid_position
from tripwright.functions.instants import to_micros, parse_timestamp
from tripwright.schema import NUMERIC_FIELDS, PING_FIELDS, REQUIRED_FIELDS
from tripwright.sources.messages import decode, is_blank
from tripwright.sources.tables import read_table

CORRUPT_JSON = "corrupt_json"


def _contract_violations() -> dict[str, Column]:
    """Map each rejection reason to its violation condition, in order of precedence."""
    max_abs_value = f"greatest({', '.join(f'abs({name})' for name in NUMERIC_FIELDS)})"
    return {
        "missing_required": F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
        ),
        "bad_time": F.isnull("event_ts"),
        # Spark orders NaN above infinity, so this also catches NaN.
        "non_finite": F.expr(f"{max_abs_value} >= double('Infinity')"),
        "bad_event_type": F.expr("event_type != 'location'"),
        "bad_position": ~is_valid_position(),
    }


def with_event_ts(pings: DataFrame) -> DataFrame:
    """Parse `event_time` into `event_ts` with millisecond precision. Unparseable values become null."""
    return pings.withColumn("event_ts", evaluate_once(parse_timestamp("event_time")))


def validate_pings(pings: DataFrame, is_corrupt: Column | None = None) -> DataFrame:
    """Add `event_ts` and `reject_reason`, which is the first contract violation or null for a valid ping.

    `is_corrupt` flags rows whose source message could not be decoded.
    """
    violations = _contract_violations()
    if is_corrupt is not None:
        violations = {CORRUPT_JSON: is_corrupt} | violations
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return with_event_ts(pings).withColumn("reject_reason", reason)


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that pass `validate_pings`, with `event_ts`, using filters that push down to Parquet."""
    return with_event_ts(pings).where(~reduce(or_, _contract_violations().values()))


def rejected_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that fail `validate_pings`, with all their fields and `reject_reason`."""
    return validate_pings(pings).where("reject_reason IS NOT NULL").drop("event_ts")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate non-blank queue messages. Supports batch and streaming DataFrames."""
    return validate_pings(decode(messages.where(~is_blank())), F.col("corrupt")).drop(
        "corrupt"
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode queue messages, keep those with a valid ping and drop the raw body."""
    return (
        validate_messages(messages)
        .where("reject_reason IS NULL")
        .drop("body", "reject_reason")
    )


def is_on_time(tolerance: timedelta) -> Column:
    """Check whether a decoded message's event time is at most `tolerance` before or after its arrival time."""
    return F.expr(
        f"abs(unix_micros(queued_at) - unix_micros(event_ts)) <= {to_micros(tolerance)}"
    )


def deduplicate_events(pings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of `event_id` and `columns`. Partial aggregation drops duplicates before the shuffle."""
    return pings.select("event_id", *columns).distinct()


def profile_fields(pings: DataFrame) -> DataFrame:
    """Return one row per ping field with its type and its record, null and non-finite counts."""

    def build_profile_sql(name: str) -> str:
        is_numeric = name in NUMERIC_FIELDS
        non_finite_sql = (
            f"count_if(abs({name}) >= double('Infinity'))" if is_numeric else "0L"
        )
        return f"""struct('{name}' AS field_name, '{"double" if is_numeric else "string"}' AS field_type,
            count(*) AS records, count(*) - count({name}) AS null_count, {non_finite_sql} AS non_finite)"""

    field_profiles = F.expr(f"array({', '.join(map(build_profile_sql, PING_FIELDS))})")
    return pings.agg(field_profiles.alias("fields")).select(F.inline("fields"))


def read_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid pings from `data_dir`, including duplicates."""
    return filter_valid_pings(read_table(spark, data_dir, "pings"))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ping's raw `event_time` string and its parsed timestamp."""
    return with_event_ts(read_table(spark, data_dir, "pings")).select(
        "event_id", "event_time", "event_ts"
    )


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored pings: schema, record count, and null and non-finite counts per field."""
    return profile_fields(read_table(spark, data_dir, "pings"))
