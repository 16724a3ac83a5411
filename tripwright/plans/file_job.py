"""Batch job that converts dongle messages in JSON Lines format into one JSON trip document per bus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.operators.contract import validate_pings
from tripwright.operators.documents import parse_documents, to_documents
from tripwright.operators.trips import summarize
from tripwright.schema import PING_FIELDS, PING_ORDER
from tripwright.sources.messages import read_json_lines
from tripwright.storage import materialize, replace_table


@dataclass(frozen=True)
class InputReport:
    """The schema used to read the input and the number of non-blank lines."""

    schema: str
    records: int


def write_trip_documents(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limit_kph: float | None = None,
    legacy_keys: bool = False,
) -> InputReport:
    """Summarise the JSON lines at `source` into `output/documents`, writing one single-line document per bus.

    Corrupt and invalid lines are written to the `output/quarantine` table with their reject reason. A rerun
    overwrites both outputs. The JSON is parsed only once.
    """
    lines = read_json_lines(spark, source)
    validated = materialize(validate_pings(lines, F.isnotnull("corrupt_record")))
    replace_table(
        validated.where("reject_reason IS NOT NULL").drop("event_ts"),
        f"{output}/quarantine",
    )

    # Distinct records can share a timestamp and event id, so use a row hash as a deterministic tiebreaker.
    row_hash = F.xxhash64(*PING_FIELDS, *map(F.isnull, PING_FIELDS))
    pings = validated.where("reject_reason IS NULL").withColumn("variant", row_hash)
    trips = summarize(
        Timeline.of(pings, ["bus_id"], [*PING_ORDER, "variant"]), limit_kph
    )
    to_documents(trips, legacy_keys=legacy_keys).select("document").write.mode(
        "overwrite"
    ).text(f"{output}/documents")
    return InputReport(
        lines.select(*PING_FIELDS).schema.treeString(), validated.count()
    )


def read_trip_documents(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents written under `output` by `write_trip_documents`, along with their parsed fields."""
    return parse_documents(spark.read.text(f"{output}/documents").toDF("document"))
