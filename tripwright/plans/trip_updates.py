"""Incrementally update a journeys table as new and late pings extend, merge or add journeys."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.functions.instants import time_bucket
from tripwright.operators.contract import decode_valid_messages, filter_valid_pings
from tripwright.operators.motion import split_trips, build_tracks
from tripwright.operators.trips import TRIP_COLUMNS, TRIP_SCHEMA, summarize
from tripwright.plans.archive import find_new_events
from tripwright.rules import SPEED_LIMIT_KPH, TRIP_GAP
from tripwright.schema import PING_ORDER, TABLES
from tripwright.sinks.tables import KeyedTable, read_or_empty
from tripwright.sources.tables import read_table
from tripwright.storage import materialize, scratch_path

_TRIP_KEY = ["bus_id", "trip_start"]


class JourneyTable:
    """Trip records split on inactivity gaps, stored at `path` and partitioned by start day.

    Pings ingested by updates are stored alongside the table, since later updates may need them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = TRIP_GAP,
        limit_kph: float = SPEED_LIMIT_KPH,
    ):
        schema = (
            f"{TRIP_SCHEMA}, pings bigint, trip_start timestamp, trip_end timestamp"
        )
        self._table = KeyedTable(
            spark, path, schema, _TRIP_KEY, time_bucket("trip_start", timedelta(days=1))
        )
        self._added_pings = f"{path}.pings"
        self._gap = gap
        self._limit_kph = limit_kph

    def read(self) -> DataFrame:
        """Read the stored journeys."""
        return self._table.read()

    def create(self, pings: DataFrame) -> None:
        """Initialize the table from unvalidated pings. Do nothing if it is already initialized."""
        if not self._table.is_initialized():
            self._table.initialize(self._records(build_tracks(pings)))

    def update(self, archived: DataFrame, messages: DataFrame) -> DataFrame:
        """Upsert journeys for the events in queue `messages` that are not in `archived` or an earlier update.

        `archived` must contain the unvalidated pings the table was created from, and may also contain pings from
        earlier updates. Only journeys near a new ping are recomputed. Their keys are returned with
        an `outcome` of 'inserted', 'updated' or 'unchanged'.
        """
        added = read_or_empty(
            archived.sparkSession,
            self._added_pings,
            f"{TABLES['pings']}, event_ts timestamp",
        )
        known_pings = filter_valid_pings(archived).select(*added.columns).union(added)
        new_pings = materialize(
            find_new_events(materialize(decode_valid_messages(messages)), known_pings)
        )
        affected = materialize(self._journeys_near(new_pings))

        bucketed = known_pings.withColumn("slot", time_bucket("event_ts", self._gap))
        matched = bucketed.join(self._slots_of(affected), ["bus_id", "slot"], "semi")
        pings = materialize(matched.select(*new_pings.columns).unionByName(new_pings))
        records = materialize(
            self._records(Timeline.of(pings, ["bus_id"], PING_ORDER, keep_copies=False))
        )
        self._table.upsert(records, delete=affected)
        # Record the new pings only after the upsert, so that an interrupted update is fully reprocessed on retry.
        new_pings.write.mode("append").parquet(self._added_pings)

        outcome = F.expr(
            "if(before IS NULL, 'inserted', if(before = pings, 'unchanged', 'updated'))"
        )
        previous_counts = affected.selectExpr(*_TRIP_KEY, "pings AS before")
        return records.join(previous_counts, _TRIP_KEY, "left").select(
            *_TRIP_KEY, outcome.alias("outcome")
        )

    def _records(self, tracks: Timeline) -> DataFrame:
        records = summarize(split_trips(tracks, self._gap), self._limit_kph)
        return records.select(*TRIP_COLUMNS, "pings", "trip_start", "trip_end")

    def _slots_of(self, journeys: DataFrame) -> DataFrame:
        """Explode journeys into one row per time slot. Slots are as wide as the gap, so a bus's journeys never share one."""
        slots = F.sequence(
            time_bucket("trip_start", self._gap), time_bucket("trip_end", self._gap)
        )
        return journeys.withColumn("slot", F.explode(slots))

    def _journeys_near(self, pings: DataFrame) -> DataFrame:
        """Return all stored journeys the pings could merge into: those in the same or an adjacent time slot."""
        slots = pings.select("bus_id", time_bucket("event_ts", self._gap).alias("slot"))
        nearby_slots = slots.withColumn(
            "slot", F.explode(F.expr("sequence(slot - 1, slot + 1)"))
        ).distinct()
        journeys = self._slots_of(self.read().select(*_TRIP_KEY, "trip_end", "pings"))
        return (
            journeys.join(nearby_slots, ["bus_id", "slot"], "semi")
            .drop("slot")
            .distinct()
        )


def trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the journeys table from the archive, upsert from the queue, and return each journey with its outcome."""
    pings = read_table(spark, data_dir, "pings")
    table = JourneyTable(spark, f"{scratch_path(spark, 'updates')}/journeys")
    table.create(pings)
    outcomes = table.update(pings, read_table(spark, data_dir, "ping_messages"))
    return (
        table.read()
        .join(outcomes, _TRIP_KEY, "left")
        .selectExpr(
            *_TRIP_KEY,
            "trip_end",
            "pings",
            "hard_brakes",
            "bigint(size(speeding)) AS speeding_count",
            "bigint(size(bus_stops)) AS stop_count",
            "fuel_consumed",
            "distance_covered",
            "coalesce(outcome, 'unchanged') AS outcome",
        )
    )
