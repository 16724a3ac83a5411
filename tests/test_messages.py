"""Test message decoding and validation. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import body, make_df, messages, make_ping
from tests.comparing import assert_same_rows, collect_rows
from tripwright.analytics.queue import profile_json_keys
from tripwright.operators.contract import (
    validate_pings,
    profile_fields,
    rejected_pings,
    filter_valid_pings,
    with_event_ts,
)
from tripwright.schema import NUMERIC_FIELDS, PING_FIELDS, REQUIRED_FIELDS, TEXT_FIELDS
from tripwright.sources.messages import decode, read_json_lines
from tripwright.streaming.feed import from_kafka_records

MALFORMED_BODIES = [
    "{oops",
    "42",
    "null",
    '"text"',
    '[{"lat": 1}]',
    '{"lat": 1',
    '{"lat": 1} trailing',
    '{"lat": 1}{"lat": 2}',
    '{"lat": 1},{"lat": 2}',
    '{"lat": 1}],"seal":0}',
    '{"lat": 1}],"other":[{}',
    '{"lat": 1,}',
    '],"items":[',
    "{'lat': 1}",
    "{lat: 1}",
    '{"lat": 01}',
    '{"lat": NaN}',
    '{"lat": "x"}',
    '{"lat": "12"}',
    '{"lat": ""}',
    '{"lat": "+Infinity"}',
    '{"lat": "nan"}',
    '{"lat": "NaN", "speed": "1"}',
    '{"gForce": true}',
    '{"fuel": [1]}',
    '{"fuel": {}}',
    '{"lat": 1, "lat": "x"}',
    r'{"note": "\q"}',
]
DECODING_CASES = {
    "{}": {},
    ' \t{ "long" : 2 , "lat":1.5e1 }\t ': {"lon": 2.0, "lat": 15.0},
    '{"lat": null, "Speed": 3, "lon": 4, "diag": {"speed": "x", "speed": 5}}': {},
    '{"lat": "x", "lat": 2, "busId": "a", "busId": "b"}': {"lat": 2.0, "bus_id": "b"},
    '{"lat": 1, "lat": null}': {},
    '{"speed": "NaN", "fuel" : "-Infinity", "lat": 1e999}': {
        "speed": math.nan,
        "fuel": -math.inf,
        "lat": math.inf,
    },
    '{"busId": 7, "eventId": true, "driverId": ["a"]}': {
        "bus_id": "7",
        "event_id": "true",
        "driver_id": '["a"]',
    },
    '{"driverId": {"a":"b"}, "lat": "NaN"}': {
        "driver_id": '{"a":"b"}',
        "lat": math.nan,
    },
    '{"busId": 1.50, "eventId": 1e2, "lat": 2.50}': {
        "bus_id": "1.50",
        "event_id": "1e2",
        "lat": 2.5,
    },
    '{"busId": 1e999}': {"bus_id": "1e999"},
    '{"busId": -0}': {"bus_id": "-0"},
    '{"busId": 0.12345678901234567891}': {"bus_id": "0.12345678901234567891"},
    '{"busId": 0.12345678901234567892, "fuel": "NaN"}': {
        "bus_id": "0.12345678901234567892",
        "fuel": math.nan,
    },
    '{"busId": [1.50,{"a-1":-2E+3},"4.0"]}': {"bus_id": '[1.50,{"a-1":-2E+3},"4.0"]'},
    '{"busId": "1.50", "eventTime": "2024-01-01"}': {
        "bus_id": "1.50",
        "event_time": "2024-01-01",
    },
    r'{"busId": "a\":\"b", "lat": "NaN"}': {"bus_id": 'a":"b', "lat": math.nan},
    '{"busId":\r\n" two\nlines "}': {"bus_id": " two lines "},
    '{"note": "%s", "speed": "Infinity"}' % ('\\"x' * 30_000): {"speed": math.inf},
}
VALID_TIMESTAMPS = {
    "2024-02-29": (2024, 2, 29),
    "2024-01-01T08:00": (2024, 1, 1, 8),
    "2024-01-01T08:00Z": (2024, 1, 1, 8),
    "2024-01-01T08:00-0130": (2024, 1, 1, 9, 30),
    "2024-03-10T02:30:00": (2024, 3, 10, 2, 30),
    "2024-01-01T08:00:00.1+02:00": (2024, 1, 1, 6, 0, 0, 100_000),
    "2024-01-01T08:00:00.123999999Z": (2024, 1, 1, 8, 0, 0, 123_000),
    "2024-01-01T18:00:00+18:00": (2024, 1, 1),
    "2024-01-01T00:00:00-00:00": (2024, 1, 1),
    "1969-12-31T23:59:59.9999Z": (1969, 12, 31, 23, 59, 59, 999_000),
    "1582-10-10": (1582, 10, 10),
    "9999-12-31T23:59:59": (9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "T08:00:00",
    "2024-W01-1",
    "2024-001",
    "2024-1-1",
    "2023-02-29",
    "2024-01-01Z",
    "2024-01-01T",
    "2024-01-01T08",
    "2024-01-01 08:00",
    "2024-01-01t08:00z",
    "2024-01-01T24:00",
    "2024-01-01T23:59:60Z",
    "2024-01-01T08:00.5",
    "2024-01-01T08:00:00.",
    "2024-01-01T08:00:00,5",
    "2024-01-01T08:00:00.1234567890",
    "2024-01-01T08:00+02",
    "2024-01-01T08:00+18:01",
    "2024-01-01T08:00+02:60",
    " 2024-01-01",
    "2024-01-01\n",
    "２０２４-01-01",
    "1709651400935",
]


def queue(spark, bodies):
    return make_df(spark, "ping_messages", messages(*((0, text) for text in bodies)))


def test_corrupt_bodies_decode_to_null_fields(spark):
    decoded = decode(queue(spark, MALFORMED_BODIES)).select(
        "body", "corrupt", *PING_FIELDS
    )
    null_row = dict.fromkeys(PING_FIELDS) | {"corrupt": True}
    assert_same_rows(
        collect_rows(decoded), [null_row | {"body": text} for text in MALFORMED_BODIES]
    )


def test_decodes_edge_case_bodies(spark):
    decoded = decode(queue(spark, DECODING_CASES)).select(
        "body", "corrupt", *PING_FIELDS
    )
    null_row = dict.fromkeys(PING_FIELDS) | {"corrupt": False}
    assert_same_rows(
        collect_rows(decoded),
        [null_row | {"body": text} | fields for text, fields in DECODING_CASES.items()],
    )


PING_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(TEXT_FIELDS, st.none() | st.text())
    | dict.fromkeys(NUMERIC_FIELDS, st.none() | st.floats())
)


@settings(max_examples=8, deadline=None)
@given(pings=st.lists(PING_STRATEGY, min_size=5, max_size=20))
def test_pings_round_trip_through_json(spark, pings):
    decoded = collect_rows(
        decode(queue(spark, map(body, pings)))
        .orderBy("message_id")
        .select(*PING_FIELDS)
    )
    assert json.dumps(decoded, sort_keys=True) == json.dumps(pings, sort_keys=True)


def test_json_lines_skip_blanks_and_keep_corrupt_lines(spark, tmp_path):
    valid_ping = make_ping("e1", "bus")
    (tmp_path / "a.json").write_text(f"{body(valid_ping)}\n\n \t\n {{oops \r\n")
    (tmp_path / "b.json").write_text(body(valid_ping))
    expected = 2 * [valid_ping | {"corrupt_record": None}] + [
        dict.fromkeys(PING_FIELDS) | {"corrupt_record": " {oops "}
    ]
    assert_same_rows(collect_rows(read_json_lines(spark, str(tmp_path))), expected)


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    now = datetime(2024, 1, 1, tzinfo=UTC)
    records = [(0, 5, now, "é".encode()), (1, 5, now, b"\xff"), (1, 6, now, None)]
    records = spark.createDataFrame(
        records, "partition int, offset long, timestamp timestamp, value binary"
    )
    messages_df = from_kafka_records(records)
    assert messages_df.dtypes == queue(spark, []).dtypes
    distinct_df = messages_df.dropDuplicates(["message_id"]).orderBy("message_id")
    assert [row.body for row in distinct_df.collect()] == [
        "é",
        "\N{REPLACEMENT CHARACTER}",
        None,
    ]


def test_parses_event_timestamps(spark):
    pings = make_df(
        spark,
        "pings",
        [{"event_time": text} for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        text: datetime(*parts, tzinfo=UTC) for text, parts in VALID_TIMESTAMPS.items()
    }
    assert {
        row["event_time"]: row["event_ts"] for row in collect_rows(with_event_ts(pings))
    } == expected


def test_reject_reason_is_first_contract_violation(spark):
    cases = [
        ({name: None, "speed": math.nan}, "missing_required")
        for name in REQUIRED_FIELDS
    ]
    for value in (math.nan, -math.inf):
        cases += [
            ({name: value, "event_type": "x"}, "non_finite") for name in NUMERIC_FIELDS
        ]
    cases += [
        ({"event_time": "junk", "speed": math.nan}, "bad_time"),
        ({"event_type": "location ", "lat": 91.0}, "bad_event_type"),
        ({"lon": -180.000001}, "bad_position"),
        (
            {
                "lat": -90.0,
                "lon": 180.0,
                "speed": -1.0,
                "bus_id": "",
                "event_time": "2043-01-01",
            },
            None,
        ),
    ]
    pings = make_df(
        spark, "pings", [make_ping("e", "bus", **fields) for fields, _ in cases]
    )
    assert [row.reject_reason for row in validate_pings(pings).collect()] == [
        reason for _, reason in cases
    ]
    assert (filter_valid_pings(pings).count(), rejected_pings(pings).count()) == (
        1,
        len(cases) - 1,
    )


def test_field_profile_distinguishes_null_from_empty_and_nan(spark):
    pings = make_df(
        spark,
        "pings",
        [make_ping("", "bus", speed=math.nan), make_ping("e", "bus", event_id=None)],
    )
    profile = {
        row.field_name: tuple(row[1:]) for row in profile_fields(pings).collect()
    }
    assert (profile["event_id"], profile["speed"]) == (
        ("string", 2, 1, 0),
        ("double", 2, 1, 1),
    )


def test_json_key_profile_uses_last_value_of_duplicate_top_level_keys(spark):
    bodies = [
        '{"lat": 1, "lat": "1", "": null, "a.b": {"lat": [], "lat": 2}}',
        '{"lat": "NaN",\n"x": [1], "y": false}',
    ]
    profile_df = profile_json_keys(
        queue(spark, [*bodies, "[1]", '{"z": 1} x', '{"z": "a\nb"}', None])
    )
    assert {tuple(row[:4]) for row in profile_df.collect()} == {
        ("lat", "string", True, 2),
        ("", "null", False, 1),
        ("a.b", "object", False, 1),
        ("x", "array", False, 1),
        ("y", "boolean", False, 1),
    }
