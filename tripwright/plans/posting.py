"""Post archived trips to the trips service through an outbox."""

from pyspark.sql import DataFrame, SparkSession

from tripwright import storage
from tripwright.operators.documents import to_documents
from tripwright.operators.motion import build_tracks
from tripwright.operators.trips import summarize
from tripwright.rules import SPEED_LIMIT_KPH
from tripwright.sinks.delivery import RetryPolicy, get_latest_deliveries
from tripwright.sinks.outbox import Outbox, compute_wave_count
from tripwright.sinks.senders import FolderSender, Sender
from tripwright.sources.tables import read_table


def deliver_archive(
    pings: DataFrame,
    sender: Sender,
    output: str,
    limit_kph: float = SPEED_LIMIT_KPH,
    retry: RetryPolicy = RetryPolicy(),
    waves: int | None = None,
) -> None:
    """Deliver every bus's trip document at least once. Rerun to resume after an interruption or error.

    Documents are staged in `output/outbox`, partitioned into `waves`, and receipts are written after each wave.
    After an interruption or outage, the next run resumes from the outbox and resends at most one wave.
    Once every document has been attempted, the next run rebuilds the outbox from the pings and sends the
    documents that were not accepted or have changed.
    """
    outbox = Outbox(pings.sparkSession, output)
    if not outbox.is_unfinished():
        outbox.fill(
            to_documents(summarize(build_tracks(pings, keep_repeats=True), limit_kph)),
            waves or compute_wave_count(pings),
        )
    outbox.deliver(sender, retry)


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Return one receipt per document per run that processed it; `error` is null if it was accepted."""
    return Outbox(spark, output).receipts.read()


def post_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post trips built from the stored pings to a file-based stub service, and return the documents it received."""
    output = storage.scratch_path(spark, "posting")
    service = FolderSender(f"{output}/service")
    deliver_archive(read_table(spark, data_dir, "pings"), service, output)
    return get_latest_deliveries(service.received(spark))
