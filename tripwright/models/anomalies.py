"""Rank trips by anomaly score against a per-bus baseline, or the fleet baseline for buses with few trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_standing
from tripwright.functions.geo import cell_id, grid_cell
from tripwright.functions.instants import seconds_between, time_bucket
from tripwright.operators.motion import (
    FIX_COLUMNS,
    is_reachable,
    kph_to,
    metres_to,
    read_tracks,
    seconds_to,
    split_trips,
    drop_spikes,
)
from tripwright.rules import FUEL_JUMP_POINTS
from tripwright.storage import materialize, replace_table, scratch_path

# Minimum number of trips for a bus to get its own baseline.
MIN_TRIPS = 5
# Grid cells per degree (about 220 m each). A cell is novel if no other trip visited it or an adjacent cell.
PATH_CELLS = 500
# Time-of-day bucket size. Departure rarity counts the trips that start in the same or an adjacent bucket.
DEPARTURE_SLOT = timedelta(minutes=30)

# Metric name -> (feature column, minimum spread). The minimum keeps a very regular bus from being
# flagged for a minor deviation.
_ANOMALY_METRICS = {
    "path": ("new_ground", 0.08),
    "departure": ("odd_hour", 0.2),
    "duration": ("minutes", 3.0),
    "distance": ("km", 0.75),
    "stops": ("standing_minutes", 2.0),
    "fuel": ("fuel_per_km", 0.04),
}
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
_TRIP_KEY = ["bus_id", "trip_no"]


def build_trip_features(tracks: Timeline, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return one row per trip with duration, distance, standing time, fuel use, path novelty and departure rarity.

    `has_habits` is true if the bus has enough trips for its own baseline. Features that cannot be computed from the
    trip's pings are null.
    """
    trips = split_trips(tracks)
    trip_bounds = materialize(
        trips.agg(
            trip_start=F.min("event_ts"), trip_end=F.max("event_ts"), pings=F.count("*")
        )
    )
    baseline_eligibility = trip_bounds.groupBy("bus_id").agg(
        (F.count("*") >= min_trips).alias("has_habits")
    )
    features = (
        trip_bounds.join(baseline_eligibility, "bus_id")
        .join(_aggregate_driving_metrics(drop_spikes(trips)), _TRIP_KEY, "left")
        .withColumn("minutes", seconds_between("trip_start", "trip_end") / 60)
        .withColumn("fuel_per_km", F.expr("if(km >= 2, fuel_points / km, NULL)"))
        .withColumn("new_ground", F.expr("if(has_habits, new_to_bus, new_to_fleet)"))
    )
    return _with_departure_rarity(materialize(features))


def _aggregate_driving_metrics(trips: Timeline) -> DataFrame:
    """Return each trip's driving totals and the fractions of its cells that are novel to the bus and to the fleet."""
    steps = trips.with_next(*FIX_COLUMNS, "fuel")
    steps = steps.with_columns(
        speed=F.coalesce("speed", kph_to("next")), **grid_cell(PATH_CELLS)
    )
    fuel_used = F.expr("fuel - next.fuel")
    step_metrics = {
        "km": F.when(is_reachable("next"), metres_to("next") / 1000).otherwise(0.0),
        "standing_minutes": F.when(
            is_standing() & F.isnotnull("next"), seconds_to("next") / 60
        ).otherwise(0.0),
        "fuel_points": F.when(fuel_used > -FUEL_JUMP_POINTS, fuel_used),
    }
    visits = steps.with_columns(cell=cell_id()).within("cell")
    visits = materialize(
        visits.agg(**{name: F.sum(value) for name, value in step_metrics.items()})
    )

    nearby_cells = F.explode(
        F.array(
            *(
                F.col("cell") + cell_id(str(y), str(x))
                for y in (-1, 0, 1)
                for x in (-1, 0, 1)
            )
        )
    )
    single_trip_flag = F.expr("int(min(trip_no) = max(trip_no)) AS new_to_bus")
    bus_cells = materialize(
        visits.withColumn("cell", nearby_cells)
        .groupBy("bus_id", "cell")
        .agg(single_trip_flag)
    )
    # Only single-bus cells can be novel to the fleet, so high-traffic cells are filtered out before the join.
    single_bus_cells = (
        bus_cells.groupBy("cell")
        .agg(F.count("*").alias("buses"), F.min("bus_id").alias("bus_id"))
        .where("buses = 1")
    )
    return (
        visits.join(bus_cells, ["bus_id", "cell"])
        .join(
            single_bus_cells.selectExpr("bus_id", "cell", "true AS is_lonely"),
            ["bus_id", "cell"],
            "left",
        )
        .groupBy(*_TRIP_KEY)
        .agg(
            F.avg("new_to_bus").alias("new_to_bus"),
            F.avg(F.expr("if(is_lonely, new_to_bus, 0)")).alias("new_to_fleet"),
            *(F.sum(name).alias(name) for name in step_metrics),
        )
    )


def _with_departure_rarity(trips: DataFrame) -> DataFrame:
    """Add `odd_hour`, the inverse count of the bus's (or fleet's) trips that depart at a similar time of day."""
    slots_per_day = timedelta(days=1) // DEPARTURE_SLOT
    trips_with_slot = trips.withColumn(
        "slot", F.pmod(time_bucket("trip_start", DEPARTURE_SLOT), F.lit(slots_per_day))
    )
    nearby_slots = F.explode(
        F.expr(
            f"transform(array(-1, 0, 1), step -> pmod(slot + step, {slots_per_day}))"
        )
    )
    bus_counts = (
        trips_with_slot.withColumn("slot", nearby_slots)
        .groupBy("bus_id", "slot")
        .agg(F.count("*").alias("of_bus"))
    )
    # Small enough to broadcast: one row per time-of-day slot.
    fleet_counts = F.broadcast(
        bus_counts.groupBy("slot").agg(F.sum("of_bus").alias("of_fleet"))
    )
    return (
        trips_with_slot.join(bus_counts, ["bus_id", "slot"])
        .join(fleet_counts, "slot")
        .selectExpr(*trips.columns, "1 / if(has_habits, of_bus, of_fleet) AS odd_hour")
    )


def compute_baselines(trips: DataFrame) -> DataFrame:
    """Compute the baseline struct `habits`, with the median (`usual`) and robust `spread` of each feature.

    Returns one row per bus with enough trips, plus a fleet-wide row with a null `bus_id`.
    """
    min_spreads = dict(_ANOMALY_METRICS.values())

    def approx_median(value: Column | str) -> Column:
        return F.percentile_approx(value, 0.5)

    def robust_spread(name: str) -> Column:
        scaled_mad = _MAD_TO_STDDEV * approx_median(
            F.expr(f"abs({name} - usual.{name})")
        )
        return F.greatest(scaled_mad, F.lit(min_spreads[name])).alias(name)

    medians = F.struct(
        *(approx_median(name).alias(name) for name in min_spreads)
    ).alias("usual")
    with_bus_medians = trips.join(
        trips.where("has_habits").groupBy("bus_id").agg(medians), "bus_id"
    )
    with_fleet_medians = trips.withColumns(
        {"bus_id": F.lit(None), "usual": trips.agg(medians).scalar()}
    )
    baseline = F.struct(
        F.any_value("usual").alias("usual"),
        F.struct(*map(robust_spread, min_spreads)).alias("spread"),
    )
    return (
        with_bus_medians.unionByName(with_fleet_medians)
        .groupBy("bus_id")
        .agg(baseline.alias("habits"))
    )


def rank_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank trips by combined robust z-score. `place` 1 is the most anomalous; `reason` is the top-scoring metric."""
    z_scores = {
        f"{metric}_score": F.expr(
            f"coalesce(abs({name} - habits.usual.{name}) / habits.spread.{name}, 0)"
        )
        for metric, (name, _) in _ANOMALY_METRICS.items()
    }
    score_structs = ", ".join(
        f"struct({metric}_score AS score, '{metric}' AS aspect)"
        for metric in _ANOMALY_METRICS
    )
    scored = (
        trips.join(baselines, "bus_id", "left")
        .withColumn(
            "habits",
            F.coalesce(
                "habits", baselines.where("bus_id IS NULL").select("habits").scalar()
            ),
        )
        .withColumns(z_scores)
        .selectExpr(
            "bus_id",
            "trip_start",
            "trip_end",
            f"sqrt({' + '.join(f'{name} * {name}' for name in z_scores)}) AS score",
            f"greatest({score_structs}).aspect AS reason",
            *z_scores,
            "pings",
            *(name for name, _ in _ANOMALY_METRICS.values()),
        )
    )
    with_rank_keys = scored.withColumns(
        {"fleet": F.lit(0), "normality": -F.col("score")}
    )
    ranked = Timeline.of_computed(
        with_rank_keys, ["fleet"], ["normality", "bus_id", "trip_start"]
    ).numbered("place")
    return ranked.rows.select("place", *scored.columns)


def trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips for review by how far their path, timing, stops and fuel use deviate from the baseline."""
    trips = materialize(build_trip_features(read_tracks(spark, data_dir)))
    return rank_trips(
        trips, replace_table(compute_baselines(trips), scratch_path(spark, "habits"))
    )
