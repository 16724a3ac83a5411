"""End-to-end CLI tests, from argument parsing to written output."""

import json
import os
from unittest import mock

import pytest

from tests.building import body, write_stream_file, messages, make_ping, write_tables
from tripwright import cli
from tripwright.catalog import QUERIES
from tripwright.cli import main, parse_arguments
from tripwright.streaming import feed

PINGS = [
    make_ping("1", "bus", 0, speed=40, g_force=-1),
    make_ping("2", "bus", 600, speed=20),
    make_ping("3", "bus", 0, lat=None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that replaces $data, $pings, $messages, $out and $service with test paths."""
    data_dir = write_tables(
        tmp_path / "data",
        pings=PINGS,
        ping_messages=messages(*((600, row) for row in PINGS)),
    )
    placeholders = {
        "$data": data_dir,
        "$out": f"{tmp_path}/out",
        "$service": f"{tmp_path}/service",
    }
    placeholders |= {
        "$pings": f"{data_dir}/pings.parquet",
        "$messages": f"{data_dir}/ping_messages.parquet",
    }

    def run_command(line: str) -> None:
        args = parse_arguments(
            [placeholders.get(token, token) for token in line.split()]
        )
        args.command(spark, args)

    return run_command


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("query speeding_count $data --output $out", "", 1),
        ("check $pings $out", "rejected", 1),
        ("trips $pings $out", "trips", 1),
        ("flat-trips $pings $out", "speed_samples", 2),
        ("backfill $pings $out --last-date 2024-01-01", "daily_trips", 1),
        ("merge $pings $messages $out", "pings", 2),
        ("update $pings $messages $out --gap 5", "journeys", 2),
        ("post $pings $out $service", "receipts", 1),
        ("bus-state $pings $out", "bus_state", 1),
    ],
)
def test_commands_write_output_tables(spark, run, tmp_path, line, table, rows):
    run(line)
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


def test_file_job_prints_schema_and_record_count(run, tmp_path, capsys):
    (tmp_path / "lines.json").write_text("\n".join(map(body, PINGS)))
    run(f"documents {tmp_path}/lines.json $out")
    stdout = capsys.readouterr().out
    assert "g_force: double" in stdout
    assert stdout.endswith("3 records\n")


def test_replay_applies_gap_speed_limit_and_service_options(run, tmp_path):
    run("replay trips-service $messages $out --service $service --gap 5 --limit-kph 30")
    lines = [
        line
        for log in (tmp_path / "service").glob("*.json")
        for line in log.read_text().splitlines()
    ]
    assert sorted(
        len(json.loads(json.loads(line)["document"])["speeding"]) for line in lines
    ) == [0, 1]


def test_corrections_use_live_job_receipts(run, tmp_path):
    on_time_messages = messages((0, make_ping("4", "other", 0)), (600, PINGS[1]))
    write_stream_file(tmp_path / "queue", "ping_messages", on_time_messages)
    correction_command = (
        f"correct $pings {tmp_path}/queue {tmp_path}/live $out $service --per-batch 1"
    )
    with pytest.raises(ValueError, match="trips-service job"):
        run(correction_command)
    run(f"replay trips-service {tmp_path}/queue {tmp_path}/live --service $service")
    run(correction_command)
    sent = [
        json.loads(line)
        for log in (tmp_path / "service").glob("*.json")
        for line in log.read_text().splitlines()
    ]
    corrections = sorted(
        (row["bus_id"], row["trip_start_time"], row["action"])
        for row in sent
        if "action" in row
    )
    assert corrections == [
        ("bus", PINGS[0]["event_time"], "add"),
        ("bus", PINGS[1]["event_time"], "withdraw"),
    ]


def test_tick_closes_streaming_windows(spark, run, tmp_path):
    run("tick $out 2024-01-02")
    run("stream feed-health $messages $out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/feed_health")
        .selectExpr("sum(messages)")
        .first()[0]
        == 3
    )


def test_backlog_drains_in_micro_batches_before_tick_is_applied(
    spark, run, tmp_path, capsys
):
    for i, row in enumerate(PINGS):
        write_stream_file(
            tmp_path / "queue", "ping_messages", messages((600 * i, row), first_id=i)
        )
        os.utime(tmp_path / "queue" / f"{i}.parquet", (i + 1, i + 1))
    run("tick $out 2024-01-02")
    run(f"stream closed-trips {tmp_path}/queue $out --per-batch 1")
    assert len(list((tmp_path / "out" / "closed_trips").iterdir())) == len(PINGS) + 1
    assert spark.read.parquet(f"{tmp_path}/out/closed_trips").select(
        "speeding.speed"
    ).collect() == [([40, 20],)]
    run("status $out")
    assert capsys.readouterr().out.split() == [
        "missing_required",
        "1",
        "undelivered",
        "0",
    ]


def test_update_retains_pings_from_previous_update(spark, run, tmp_path):
    for seconds in (700, 800):
        write_stream_file(
            tmp_path / str(seconds),
            "ping_messages",
            messages((seconds, make_ping(str(seconds), "bus", seconds))),
        )
        run(f"update $pings {tmp_path}/{seconds} $out")
    assert spark.read.parquet(f"{tmp_path}/out/journeys").select("pings").collect() == [
        (4,)
    ]


def test_source_options_and_headers_are_forwarded(spark, run, monkeypatch):
    # Dummy token for this test.
    monkeypatch.setenv("TRIPS_TOKEN", "Bearer abc=")
    with mock.patch.object(cli, "feed") as mock_feed, mock.patch.dict(
        cli._STREAMING_JOBS, {"trips-service": passed_sender}
    ):
        run(
            "stream trips-service pings $out --kafka broker:9092 --per-batch 500 --service https://trips.example "
            "--source-option kafka.security.protocol=SASL_SSL --header Authorization=$TRIPS_TOKEN"
        )
    assert mock_feed.run.call_args.args[1].headers == {"Authorization": "Bearer abc="}
    assert feed.kafka_options(
        *mock_feed.kafka_feed.call_args.args, **mock_feed.kafka_feed.call_args.kwargs
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "pings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
        "kafka.security.protocol": "SASL_SSL",
    }


def passed_sender(_feed, _output, sender):
    """Stub a streaming job, returning its sender so the test can inspect it."""
    return sender


def test_rejects_job_with_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["replay", "trips-service", "in", "out"])
    assert "needs --service" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(QUERIES)
