"""Fuel analytics: refuelling, consumption and losses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.time_ranges import aggregate_ranges
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_finite
from tripwright.functions.instants import (
    MICROSECOND,
    seconds_between,
    shift_timestamp,
    time_bucket_start,
)
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import is_within, read_tracks
from tripwright.rules import FUEL_JUMP_POINTS
from tripwright.schema import PING_ORDER
from tripwright.sources.tables import read_table

# A larger odometer delta between two readings indicates a fault or a long outage and is excluded from fuel economy.
MAX_STEP_KM = 50.0
# Maximum odometer delta for a bus to count as parked.
MAX_PARKED_KM = 0.5
# Purchases are matched to readings within this window, excluding those that may have been taken during refuelling.
PURCHASE_MATCH_WINDOW = timedelta(hours=72)
REFUEL_DURATION = timedelta(minutes=10)
EXCESS_LITRES = 10.0
SMOOTHING_TIME_CONSTANT = timedelta(seconds=120)
# After this many time constants a reading's weight is 1e-26, far below the precision of a double.
_DECAY_CUTOFF = 60

_HAS_FUEL_AND_MILEAGE_SQL = "fuel IS NOT NULL AND mileage IS NOT NULL"


def _is_positive(col_name: str) -> Column:
    return is_finite(col_name) & (F.col(col_name) > 0)


def _is_refill() -> Column:
    return F.expr("fuel - prev.fuel") >= FUEL_JUMP_POINTS


def with_litres(
    df: DataFrame, buses: DataFrame, percent_expr: str, output_col: str = "litres"
) -> DataFrame:
    """Add a column converting `percent_expr` of each bus's tank to litres; null where the tank size is unknown."""
    tank_sizes = buses.where(_is_positive("tank_litres")).select(
        "bus_id", "tank_litres"
    )
    return df.join(tank_sizes, "bus_id", "left").selectExpr(
        *df.columns, f"({percent_expr}) * tank_litres / 100 AS {output_col}"
    )


def find_refuels(tracks: Timeline, buses: DataFrame) -> DataFrame:
    """Return readings where the fuel level rose by at least `FUEL_JUMP_POINTS` since the bus's previous reading."""
    readings = tracks.where("fuel IS NOT NULL").with_previous("event_ts", "fuel").rows
    refuels = readings.where(_is_refill()).selectExpr(
        "event_id",
        "bus_id",
        "prev.event_ts AS before_ts",
        "event_ts AS after_ts",
        "prev.fuel AS fuel_before",
        "fuel AS fuel_after",
        "lat",
        "lon",
    )
    return with_litres(refuels, buses, "fuel_after - fuel_before")


def measure_economy(tracks: Timeline, buses: DataFrame) -> DataFrame:
    """Compute fuel use, distance and litres per 100 km for each bus, excluding refills and odometer jumps."""
    steps = tracks.where(_HAS_FUEL_AND_MILEAGE_SQL).with_previous("fuel", "mileage")
    steps = steps.with_columns(km=F.expr("mileage - prev.mileage"))
    valid_steps = steps.where(~_is_refill() & F.col("km").between(0, MAX_STEP_KM))
    totals = valid_steps.agg(
        km=F.sum("km"), fuel_points=F.expr("sum(prev.fuel - fuel)")
    )
    litres_per_100km = F.expr("try_divide(100 * litres, km)")
    return with_litres(totals, buses, "fuel_points").withColumn(
        "litres_per_100km", litres_per_100km
    )


def find_parked_losses(tracks: Timeline) -> DataFrame:
    """Return reporting gaps during which the fuel level dropped although the odometer shows the bus was parked."""
    steps = tracks.where(_HAS_FUEL_AND_MILEAGE_SQL).with_previous(
        "event_ts", "driver_id", "lat", "lon", "fuel", "mileage"
    )
    parked_gaps = steps.rows.where(
        ~is_within("prev") & (F.expr("abs(mileage - prev.mileage)") <= MAX_PARKED_KM)
    )
    return parked_gaps.selectExpr(
        "event_id",
        "bus_id",
        "prev.driver_id",
        "prev.event_ts AS parked_at",
        "event_ts AS resumed_at",
        "prev.lat",
        "prev.lon",
        "prev.fuel - fuel AS points_lost",
    ).where(F.col("points_lost") >= FUEL_JUMP_POINTS)


def check_purchases(
    purchases: DataFrame, pings: DataFrame, buses: DataFrame
) -> DataFrame:
    """Reconcile each purchase with the measured fuel increase, adding a `verdict` of ok, excess or unknown."""
    purchases = purchases.select(
        "purchase_id", "bus_id", "litres", "amount", "bought_at"
    ).distinct()
    range_starts = F.explode(
        F.array(
            shift_timestamp("bought_at", -REFUEL_DURATION - PURCHASE_MATCH_WINDOW),
            F.col("bought_at"),
        )
    )
    reading = F.struct(*PING_ORDER, "fuel")
    range_stats = aggregate_ranges(
        pings.where("fuel IS NOT NULL"),
        purchases.where("bus_id IS NOT NULL").select(
            "purchase_id", "bus_id", "bought_at", range_starts.alias("range_start")
        ),
        key="bus_id",
        probe_id="purchase_id",
        width=PURCHASE_MATCH_WINDOW + MICROSECOND,
        first=("min", reading),
        last=("max", reading),
    )
    is_after_purchase = F.expr("range_start = bought_at")
    is_in_match_window = F.col("last.event_ts") >= shift_timestamp(
        "bought_at", -PURCHASE_MATCH_WINDOW
    )
    fuel_levels = range_stats.groupBy("purchase_id").agg(
        F.max(
            F.when(~is_after_purchase & is_in_match_window, F.col("last.fuel"))
        ).alias("fuel_before"),
        F.max(F.when(is_after_purchase, F.col("first.fuel"))).alias("fuel_after"),
    )
    purchases_with_levels = purchases.drop("bought_at").join(
        fuel_levels, "purchase_id", "left"
    )
    known_verdict = F.when(
        F.expr("litres - tank_gain") > EXCESS_LITRES, "excess"
    ).otherwise("ok")
    verdict = F.when(
        F.isnotnull("tank_gain") & _is_positive("litres"), known_verdict
    ).otherwise("unknown")
    return with_litres(
        purchases_with_levels, buses, "fuel_after - fuel_before", "tank_gain"
    ).withColumn("verdict", verdict)


def smooth_fuel(
    tracks: Timeline, time_constant: timedelta = SMOOTHING_TIME_CONSTANT
) -> DataFrame:
    """Compute an exponential moving average (EMA) of irregularly spaced fuel readings, resetting at each refill.

    The EMA equals the current reading plus all earlier drops in level, each decayed by the time since it
    began. Weighting the drops against a common time origin turns the recurrence into a running sum.
    To avoid overflow, the origin advances with each time bucket (`era`), which carries over the previous one's sum.
    """
    tau_seconds = time_constant.total_seconds()
    bucket_width = _DECAY_CUTOFF * time_constant

    def exp_weight(timestamp_col: str) -> Column:
        return F.exp(seconds_between("era", timestamp_col) / tau_seconds)

    refill_cycles = (
        tracks.where("fuel IS NOT NULL")
        .with_previous("event_ts", "fuel")
        .with_columns(era=time_bucket_start("event_ts", bucket_width))
        .with_columns(
            fall=F.when(
                ~_is_refill(), F.expr("prev.fuel - fuel") * exp_weight("prev.event_ts")
            ).otherwise(0.0)
        )
        .runs("tank_no", continues=~_is_refill())
    )
    cumulative_drops = (
        refill_cycles.within("era").with_running(falls=("sum", "fall")).across("era")
    )
    carryover = F.when(
        F.expr("prev.era < era"), F.col("prev.falls") * exp_weight("prev.era")
    ).otherwise(0.0)
    readings = (
        cumulative_drops.with_previous("era", "falls")
        .with_running(lowest=("min", "fuel"), highest=("max", "fuel"))
        .within("era")
        .with_running(inherited=("sum", carryover))
    )
    ema = F.col("fuel") + F.expr("falls + inherited") / exp_weight("event_ts")
    # Clamp the EMA so that rounding errors cannot push it outside the range of its input readings.
    clamped_ema = F.least(F.greatest(ema, "lowest"), "highest")
    return readings.rows.select(
        "event_id", "bus_id", "event_ts", "fuel", clamped_ema.alias("smooth_fuel")
    )


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refuelling events detected from the fuel level."""
    return find_refuels(
        read_tracks(spark, data_dir), read_table(spark, data_dir, "buses")
    )


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's fuel consumption per 100 km, excluding refuelling and odometer resets."""
    return measure_economy(
        read_tracks(spark, data_dir), read_table(spark, data_dir, "buses")
    )


def parked_fuel_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel losses from parked buses, which may indicate theft or a leak."""
    return find_parked_losses(read_tracks(spark, data_dir))


def fuel_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fuel-card purchases with the measured increase in fuel level."""
    purchases = read_table(spark, data_dir, "fuel_purchases")
    buses = read_table(spark, data_dir, "buses")
    return check_purchases(purchases, read_valid_pings(spark, data_dir), buses)


def fuel_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel reading with a smoothed level that filters out noise from fuel slosh."""
    return smooth_fuel(read_tracks(spark, data_dir))
