"""Hard-braking and speeding analytics by episode, driver and location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.algorithms.time_ranges import aggregate_ranges
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_hard_brake, is_speeding, is_standing
from tripwright.functions.geo import grid_cell
from tripwright.functions.instants import (
    MICROSECOND,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tripwright.operators.contract import deduplicate_events, read_valid_pings
from tripwright.operators.motion import (
    find_episodes,
    fill_speed,
    is_reachable,
    is_within,
    metres_to,
    read_tracks,
)
from tripwright.rules import SPEED_LIMIT_KPH
from tripwright.storage import materialize

BRAKE_CONTEXT_WINDOW = timedelta(seconds=60)
# Grid resolution: cells of about 110 m, enough to cover a junction and its approaches.
HOTSPOT_CELLS_PER_DEGREE = 1_000


def find_speeding_episodes(
    tracks: Timeline, limit_kph: float = SPEED_LIMIT_KPH
) -> DataFrame:
    """Merge consecutive pings above the speed limit into episodes."""
    speeding_pings = find_episodes(fill_speed(tracks), is_speeding(limit_kph))
    aggregations = {
        "start_ts": F.min("event_ts"),
        "end_ts": F.max("event_ts"),
        "pings": F.count("*"),
        "top_speed": F.max("speed"),
        "mean_speed": F.avg("speed"),
    }
    episodes = speeding_pings.agg(
        first=speeding_pings.first("event_id", "driver_id"), **aggregations
    )
    return episodes.selectExpr(
        "first.event_id AS first_event_id", "bus_id", "first.driver_id", *aggregations
    )


def measure_speeds_around_brakes(
    pings: DataFrame, context_window: timedelta = BRAKE_CONTEXT_WINDOW
) -> DataFrame:
    """Return each hard brake with the maximum speed before it, the minimum speed after it and the time to stop.

    Only speeds reported within `context_window` on either side of the event are considered.
    """
    brakes = materialize(
        deduplicate_events(
            pings.where(is_hard_brake()), "bus_id", "event_ts", "g_force"
        )
    )
    range_starts = F.explode(
        F.array(
            shift_timestamp("event_ts", -context_window),
            shift_timestamp("event_ts", MICROSECOND),
        )
    )
    range_stats = aggregate_ranges(
        pings.where("speed IS NOT NULL"),
        brakes.withColumn("range_start", range_starts),
        key="bus_id",
        probe_id="event_id",
        width=context_window,
        highest=("max", "speed"),
        lowest=("min", "speed"),
        stopped_at=("min", F.when(is_standing(), F.col("event_ts"))),
    )
    return range_stats.groupBy(*brakes.columns).agg(
        F.min_by("highest", "range_start").alias("speed_before"),
        F.max_by("lowest", "range_start").alias("speed_after"),
        F.max_by(seconds_between("event_ts", "stopped_at"), "range_start").alias(
            "seconds_to_stop"
        ),
    )


def score_drivers(tracks: Timeline, limit_kph: float = SPEED_LIMIT_KPH) -> DataFrame:
    """Aggregate driver metrics across buses and rank by hard brakes per 100 km; drivers below 1 km are unranked."""
    distance_m = F.when(
        is_within("next") & is_reachable("next"), metres_to("next")
    ).otherwise(0.0)
    aggregations = {
        "pings": F.count("*"),
        "buses": F.lit(1),
        "hard_brakes": F.count_if(is_hard_brake()),
        "speeding_count": F.count_if(is_speeding(limit_kph)),
        "km": F.sum(distance_m) / 1000,
    }
    bus_driver_metrics = fill_speed(tracks).within("driver_id").agg(**aggregations)
    driver_metrics = (
        bus_driver_metrics.groupBy("driver_id")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn(
            "brakes_per_100km", F.expr("if(km >= 1, 100 * hard_brakes / km, NULL)")
        )
    )
    scored_drivers = driver_metrics.withColumns(
        {"rated": F.isnotnull("brakes_per_100km"), "safety": -F.col("brakes_per_100km")}
    )
    numbered_drivers = Timeline.of_computed(
        scored_drivers, ["rated"], ["safety", "driver_id"]
    ).numbered("place")
    ranked_drivers = (
        numbered_drivers.within("safety")
        .with_running(shared_place=("min", "place"))
        .rows
    )
    return ranked_drivers.selectExpr(
        *driver_metrics.columns, "if(rated, shared_place, NULL) AS risk_rank"
    )


def compute_weekly_brake_rates(pings: DataFrame) -> DataFrame:
    """Compute hard brakes per 1,000 g-force readings by driver and date, for the trailing 7 days and the 7 before."""
    readings = deduplicate_events(
        pings.where("g_force IS NOT NULL"),
        "driver_id",
        utc_date("event_ts").alias("service_date"),
        "g_force",
    )
    daily_counts = readings.groupBy("driver_id", "service_date").agg(
        F.count("*").alias("readings"), F.count_if(is_hard_brake()).alias("hard_brakes")
    )
    driver_window = Window.partitionBy("driver_id").orderBy(F.unix_date("service_date"))
    current_week = driver_window.rangeBetween(-6, 0)
    previous_week = driver_window.rangeBetween(-13, -7)
    return daily_counts.withColumns(
        {
            "week_readings": F.sum("readings").over(current_week),
            "week_brakes": F.sum("hard_brakes").over(current_week),
            "week_rate": 1000
            * F.sum("hard_brakes").over(current_week)
            / F.sum("readings").over(current_week),
            "previous_rate": 1000
            * F.sum("hard_brakes").over(previous_week)
            / F.sum("readings").over(previous_week),
        }
    )


def find_brake_hotspots(pings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` grid cells with hard brakes, ranked by the total in their 3x3 neighbourhood."""
    cell_cols = ["cell_y", "cell_x"]
    gridded_pings = pings.withColumns(grid_cell(HOTSPOT_CELLS_PER_DEGREE))
    brakes = deduplicate_events(
        gridded_pings.where(is_hard_brake()), "bus_id", *cell_cols
    )
    brake_counts = brakes.groupBy(*cell_cols).agg(
        F.count("*").alias("hard_brakes"), F.count_distinct("bus_id").alias("buses")
    )

    neighbour_offsets = F.explode(F.lit([-1, 0, 1]))
    is_centre_cell = F.expr("north = 0 AND east = 0")
    sort_order = [F.desc("nearby_brakes"), F.desc("hard_brakes"), *cell_cols]
    hotspots = materialize(
        brake_counts.withColumn("north", neighbour_offsets)
        .withColumn("east", neighbour_offsets)
        .groupBy(
            F.expr("cell_y + north").alias("cell_y"),
            F.expr("cell_x + east").alias("cell_x"),
        )
        .agg(
            F.max(F.when(is_centre_cell, F.col("hard_brakes"))).alias("hard_brakes"),
            F.sum("hard_brakes").alias("nearby_brakes"),
            F.max(F.when(is_centre_cell, F.col("buses"))).alias("buses"),
        )
        .where("hard_brakes IS NOT NULL")
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
    )
    ping_counts = (
        deduplicate_events(gridded_pings.join(hotspots, cell_cols, "semi"), *cell_cols)
        .groupBy(*cell_cols)
        .agg(F.count("*").alias("pings"))
    )
    return hotspots.join(ping_counts, cell_cols).select(
        "place", *cell_cols, "hard_brakes", "nearby_brakes", "buses", "pings"
    )


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding as episodes with a time span and top speed, so high ping rates do not inflate the count."""
    return find_speeding_episodes(read_tracks(spark, data_dir))


def hard_brake_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hard brake with the speeds just before and after it, and the time until the bus stopped."""
    return measure_speeds_around_brakes(read_valid_pings(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers ranked by hard brakes per distance driven, with their speeding counts."""
    return score_drivers(read_tracks(spark, data_dir))


def driver_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's rolling seven-day hard-brake rate and the rate for the previous week."""
    return compute_weekly_brake_rates(read_valid_pings(spark, data_dir))


def brake_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 locations by number of nearby hard brakes."""
    return find_brake_hotspots(read_valid_pings(spark, data_dir))
