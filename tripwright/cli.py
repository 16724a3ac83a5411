"""Command-line interface for batch jobs, streaming jobs and built-in queries over bus telemetry."""

import argparse
import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripwright.catalog import QUERIES
from tripwright.plans import archive, backfill, file_job, posting, trip_tables
from tripwright.plans.corrections import TripCorrector
from tripwright.plans.trip_updates import JourneyTable
from tripwright.rules import LATENESS, SPEED_LIMIT_KPH, TRIP_GAP, LiveRules
from tripwright.schema import TABLES
from tripwright.session import build_session
from tripwright.sinks.senders import FolderSender, HttpSender, Sender
from tripwright.sources.tables import read_messages, read_pings, read_table
from tripwright.storage import exists, scratch_scope
from tripwright.streaming import (
    alerts,
    boards,
    feed,
    ingest,
    intake,
    running_trips,
    trips,
)
from tripwright.streaming.replay import Job, replay


def _list() -> None:
    """List the built-in queries."""
    print(
        "".join(
            f"{name:26}{inspect.getdoc(query)}\n" for name, query in QUERIES.items()
        ),
        end="",
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a data folder, and show its first rows or write the full result."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate pings and split them into valid and rejected records."""
    trip_tables.write_validated_pings(read_pings(spark, args.pings), args.output)


def _trips(spark: SparkSession, args: Namespace) -> None:
    """Write one trip record per bus."""
    trip_tables.write_trips(read_pings(spark, args.pings), args.output, args.limit_kph)


def _flat_trips(spark: SparkSession, args: Namespace) -> None:
    """Write each bus's totals, speed samples and stops as flat tables."""
    trip_tables.write_flat_trips(read_pings(spark, args.pings), args.output)


def _documents(spark: SparkSession, args: Namespace) -> None:
    """Convert dongle messages in JSON Lines format into one JSON trip document per bus."""
    options = {"limit_kph": args.limit_kph, "legacy_keys": args.legacy_keys}
    report = file_job.write_trip_documents(spark, args.lines, args.output, **options)
    print(f"{report.schema}{report.records} records")


def _post(spark: SparkSession, args: Namespace) -> None:
    """Deliver each bus's trip document to the trips service."""
    posting.deliver_archive(
        read_pings(spark, args.pings),
        _sender(args),
        args.output,
        args.limit_kph,
        waves=args.waves,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Build or rebuild the trip records per bus and service day."""
    pings = read_pings(spark, args.pings)
    dates = backfill.backfill_daily_trips(
        pings, args.output, args.first_date, args.last_date, run_name=args.run_name
    )
    print(f"{len(dates)} dates written")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge queue messages into the ping archive, creating it from the pings if it does not exist."""
    archive.create_archive(read_pings(spark, args.pings), args.output)
    archive.merge_messages(read_messages(spark, args.messages), args.output)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Upsert journeys from queue messages, creating the table from the pings if it does not exist."""
    pings = read_pings(spark, args.pings)
    table = JourneyTable(spark, f"{args.output}/journeys", args.gap, args.limit_kph)
    table.create(pings)
    table.update(pings, read_messages(spark, args.messages)).groupBy(
        "outcome"
    ).count().show()


def _build_streaming_job(spark: SparkSession, args: Namespace) -> Job:
    """Return the selected streaming job, bound to the options its signature accepts."""
    job = _STREAMING_JOBS[args.job]
    options = {
        "rules": LiveRules(args.gap, args.lateness, args.limit_kph, args.disorder)
    }
    if args.service:
        options |= {"sender": _sender(args)}
    if args.plan:
        options |= {"timetable": read_table(spark, args.plan, "timetable")}
        options |= {"stops": read_table(spark, args.plan, "planned_stops")}
    return partial(
        job,
        **{
            name: options[name]
            for name in inspect.signature(job).parameters
            if name in options
        },
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a stored table of messages through a streaming job, flushing all open state at the end."""
    replay(
        spark,
        args.messages,
        _build_streaming_job(spark, args),
        args.output,
        args.rows_per_batch,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on messages from a Kafka topic or a Parquet file stream."""
    source = _read_message_stream(spark, args)
    heartbeat = feed.FeedHeartbeat(spark, f"{args.output}/clock")
    feed.run(
        spark,
        _build_streaming_job(spark, args)(heartbeat.attach(source), args.output),
        args.every,
        heartbeat,
    )


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Process the queue backlog and notify the trips service of trips added, changed or superseded by late messages."""
    if not exists(spark, f"{args.live}/checkpoints/intake") or args.live.rstrip(
        "/"
    ) == args.output.rstrip("/"):
        raise ValueError(
            f"{args.live} must be the output folder of a trips-service job, and not this job's own"
        )
    live_receipts = trips.read_receipts(spark, args.live)
    corrector = TripCorrector(
        spark, args.output, LiveRules(gap=args.gap, limit_kph=args.limit_kph)
    )
    corrector.catch_up(_read_message_stream(spark, args))
    corrector.correct(read_pings(spark, args.pings), live_receipts, _sender(args))


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return feed.kafka_feed(
            spark,
            args.kafka,
            args.source,
            **_source_options(args, "maxOffsetsPerTrigger"),
        )
    return _read_file_stream(spark, args, args.source, "ping_messages")


def _read_file_stream(
    spark: SparkSession, args: Namespace, folder: str, table: str
) -> DataFrame:
    return feed.read_file_stream(
        spark, folder, table, **_source_options(args, "maxFilesPerTrigger")
    )


def _source_options(args: Namespace, rate_limit_option: str) -> dict[str, object]:
    return dict(args.source_option) | (
        {rate_limit_option: args.per_batch} if args.per_batch else {}
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print a streaming job's quarantined message counts by reason and its undelivered document count."""
    counts = sorted(
        intake.read_quarantine(spark, args.output)
        .groupBy("reject_reason")
        .count()
        .collect()
    )
    for name, count in [
        *counts,
        ("undelivered", trips.read_undelivered(spark, args.output).count()),
    ]:
        print(f"{name:18}{count}")


def _tick(spark: SparkSession, args: Namespace) -> None:
    """Send a heartbeat marking the queue complete up to a given time, so an idle streaming job can close trips."""
    until = args.until if args.until.tzinfo else args.until.replace(tzinfo=UTC)
    feed.FeedHeartbeat(spark, f"{args.output}/clock").tick(until)


def _bus_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain each bus's latest position and readings from a Parquet file stream of pings."""
    feed.run(
        spark,
        boards.bus_state_job(
            _read_file_stream(spark, args, args.pings, "pings"), args.output
        ),
        args.every,
    )


def _ticket_context(spark: SparkSession, args: Namespace) -> None:
    """Enrich each workshop ticket with the preceding day of telemetry, reading both from Parquet file streams."""
    streams = _read_file_stream(spark, args, args.pings, "pings"), _read_file_stream(
        spark, args, args.tickets, "breakdowns"
    )
    feed.run(spark, boards.breakdown_context_job(*streams, args.output), args.every)


_STREAMING_JOBS = {
    "ingest": ingest.ingest_job,
    "feed-health": ingest.feed_health_job,
    "running-trips": running_trips.running_trips_job,
    "closed-trips": trips.closed_trips_job,
    "trips-service": trips.trips_service_job,
    "safety-windows": alerts.safety_windows_job,
    "speeding-alerts": alerts.speeding_alerts_job,
    "silence-alerts": alerts.silence_alerts_job,
    "brake-bursts": alerts.brake_bursts_job,
    "stop-arrivals": boards.stop_arrivals_job,
}
_REQUIRED_OPTION_BY_JOB = {"trips-service": "service", "stop-arrivals": "plan"}


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE, expanding $NAME environment variables in the value to keep secrets off the command line."""
    name, value = text.split("=", 1)
    return name, os.path.expandvars(value)


def _sender(args: Namespace) -> Sender:
    is_url = args.service.startswith(("http://", "https://"))
    return (
        HttpSender(args.service, dict(args.header))
        if is_url
        else FolderSender(args.service)
    )


_KEY_VALUE_ARGUMENT = {
    "action": "append",
    "type": _parse_key_value,
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the list command"},
    "job": {"choices": _STREAMING_JOBS},
    "data": {"help": f"folder with NAME.parquet for {', '.join(TABLES)}"},
    "pings": {"help": "Parquet file or folder of pings"},
    "messages": {"help": "Parquet file or folder of queue messages"},
    "tickets": {"help": "Parquet file or folder of workshop tickets"},
    "lines": {"help": "file or folder of JSON lines"},
    "source": {"help": "folder of queue messages or, with --kafka, a topic"},
    "output": {"help": "folder for the results"},
    "live": {
        "help": "output folder of the trips-service job whose deliveries are to be corrected"
    },
    "service": {"help": "URL of the trips service, or a folder that stands in for it"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time, in UTC unless it names a zone",
    },
    "limit-kph": {
        "type": float,
        "default": SPEED_LIMIT_KPH,
        "help": "only speeds above this count as speeding",
    },
    "gap": {
        "type": _parse_minutes,
        "default": TRIP_GAP,
        "help": "minutes of silence after which a trip ends",
    },
    "lateness": {
        "type": _parse_minutes,
        "default": LATENESS,
        "help": "minutes allowed between a ping's time and arrival",
    },
    "disorder": {
        "type": _parse_minutes,
        "default": timedelta(0),
        "help": "minutes by which partitions may lag each other",
    },
    "every": {
        "type": _parse_minutes,
        "help": "minutes between micro-batches; without it, catch up and stop",
    },
    "legacy-keys": {"action": "store_true", "help": "spell hardBrakes as handBrakes"},
    "waves": {
        "type": int,
        "help": "store the receipts this many times on the way; by default it follows the input",
    },
    "first-date": {"type": date.fromisoformat},
    "last-date": {"type": date.fromisoformat},
    "run-name": {
        "default": "initial",
        "help": "a known name resumes, a new one rebuilds",
    },
    "plan": {"help": "data folder with the timetable and planned stops"},
    "kafka": {"help": "bootstrap servers"},
    "rows-per-batch": {"type": int},
    "per-batch": {
        "type": int,
        "help": "most files or, with --kafka, messages that a micro-batch takes",
    },
    "source-option": _KEY_VALUE_ARGUMENT
    | {"help": "option of Spark's source, such as kafka.security.protocol=SASL_SSL"},
    "header": _KEY_VALUE_ARGUMENT
    | {"help": "HTTP header for the trips service; $NAME is read from the environment"},
}
_JOB_OPTIONS = "--gap --lateness --disorder --limit-kph --service --header --plan"
_STREAM_OPTIONS = "--every --per-batch --source-option"
_CORRECTION_OPTIONS = "--kafka --per-batch --source-option --header --gap --limit-kph"


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments. The result's `command` attribute holds the function to run."""
    parser = argparse.ArgumentParser(prog="tripwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, arguments: str, **defaults: object
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument.removeprefix("--")])
        subparser.set_defaults(command=command, **defaults)

    add_command("list", _list, "")
    add_command("query", _query, "name data --output")
    add_command("check", _check, "pings output")
    add_command("trips", _trips, "pings output --limit-kph", limit_kph=None)
    add_command("flat-trips", _flat_trips, "pings output")
    add_command(
        "documents",
        _documents,
        "lines output --limit-kph --legacy-keys",
        limit_kph=None,
    )
    add_command("post", _post, "pings output service --header --limit-kph --waves")
    add_command(
        "backfill", _backfill, "pings output --first-date --last-date --run-name"
    )
    add_command("merge", _merge, "pings messages output")
    add_command("update", _update, "pings messages output --gap --limit-kph")
    add_command(
        "replay", _replay, f"job messages output --rows-per-batch {_JOB_OPTIONS}"
    )
    add_command(
        "stream", _stream, f"job source output --kafka {_STREAM_OPTIONS} {_JOB_OPTIONS}"
    )
    add_command(
        "correct", _correct, f"pings source live output service {_CORRECTION_OPTIONS}"
    )
    add_command("tick", _tick, "output until")
    add_command("status", _status, "output")
    add_command("bus-state", _bus_state, f"pings output {_STREAM_OPTIONS}")
    add_command(
        "ticket-context", _ticket_context, f"pings tickets output {_STREAM_OPTIONS}"
    )

    args = parser.parse_args(argv)
    required_option = _REQUIRED_OPTION_BY_JOB.get(getattr(args, "job", None))
    if required_option and not getattr(args, required_option):
        parser.error(f"the job {args.job} needs --{required_option}")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables."""
    args = parse_arguments(argv)
    if args.command is _list:
        _list()
        return
    spark = build_session()
    with scratch_scope(spark):
        args.command(spark, args)
