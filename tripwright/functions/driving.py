"""Predicates for hard braking, stops, speeding and impossible moves, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.rules import (
    MAX_PLAUSIBLE_SPEED_MPS,
    GPS_TOLERANCE_M,
    HARD_BRAKE_G,
    SPEED_LIMIT_KPH,
)


def is_hard_brake(threshold_g: float = HARD_BRAKE_G) -> Column:
    """Return whether the ping's g-force is strictly below the threshold, or null if the reading is null."""
    return F.col("g_force") < threshold_g


def is_speeding(limit_kph: float = SPEED_LIMIT_KPH) -> Column:
    """Return whether the ping's speed is strictly above the limit, or null if the speed is null."""
    return F.col("speed") > limit_kph


def is_standing() -> Column:
    """Return whether the ping's speed is exactly 0, or null if the speed is null."""
    return F.col("speed") == 0


def is_impossible_move(metres: Column, seconds: Column) -> Column:
    """Return whether the move exceeds the maximum plausible speed, allowing for GPS noise."""
    return metres > GPS_TOLERANCE_M + MAX_PLAUSIBLE_SPEED_MPS * seconds


def is_finite(col_name: str) -> Column:
    """Return whether the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({col_name}) < double('Infinity')")
