"""Default fleet thresholds. Jobs accept them as arguments where a user may want to override them."""

from dataclasses import dataclass
from datetime import timedelta

# A g-force strictly below this is a hard brake.
HARD_BRAKE_G = -0.5
# A speed strictly above this is speeding.
SPEED_LIMIT_KPH = 50.0
# Maximum realistic bus speed; anything above is a sensor or GPS fault.
TOP_SPEED_KPH = 150.0
# An inactivity gap longer than this ends a trip.
TRIP_GAP = timedelta(minutes=30)
# A message is on time if its event time and arrival time differ by at most this much.
LATENESS = timedelta(minutes=10)
# A move is implausible if its distance exceeds the GPS tolerance plus this speed times the elapsed time.
GPS_TOLERANCE_M = 50.0
MAX_PLAUSIBLE_SPEED_MPS = 40.0
# A fuel level change of this many percentage points is too large to be noise from sloshing.
FUEL_JUMP_POINTS = 5.0
# Maximum distance for matching a bus to a stop, and maximum time offset for matching it to a scheduled call.
STOP_RADIUS_M = 50.0
CALL_TOLERANCE = timedelta(minutes=15)


@dataclass(frozen=True)
class LiveRules:
    """Thresholds shared by the streaming jobs."""

    gap: timedelta = TRIP_GAP
    lateness: timedelta = LATENESS
    limit_kph: float = SPEED_LIMIT_KPH
    # How long to delay results for messages read out of arrival order, e.g. when partitions have uneven lag.
    # Messages that exceed this delay are quarantined.
    disorder: timedelta = timedelta(0)
