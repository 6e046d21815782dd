"""Tests for message decoding, dead-letter handling and conversion to and from Kafka rows."""

import json
from random import Random

import pytest

from haulscope.schemas import MESSAGE_SCHEMA
from haulscope.sources.topic import (
    KafkaTopic,
    dead_letters,
    decode_records,
    from_kafka,
    iter_offset_chunks,
    to_kafka,
)
from tests.comparison import assert_rows_equal
from tests.tables import at, make_df, make_message

# Synthetic invalid payloads, grouped by expected rejection reason.
REJECTED = {
    "empty": [None, "", " \t\r\n"],
    "bad_json": [
        "PING",
        " ",
        '{"Asset_ID": "a"',
        '{"Asset_ID": "a"}}',
        '{"Asset_ID": "a"}]',
        '{"Asset_ID": "a",}',
        '{"Asset_ID": "a"} {"Asset_ID": "b"}',
        '{"Asset_ID": "a"},{"_seal": "0"}]',
        '{"Asset_ID": "a"},{"_seal": "0"}]}',
        '{}], "list": [{}, {"Asset_ID": "a"}',
        '{"Asset_ID": "a", "Waiting_Time": NaN}',
        '{"Asset_ID": "a", "Waiting_Time": 01}',
        '{"Asset_ID": "a\tb"}',
        "{'Asset_ID': 'a'}",
        "1, 2",
    ],
    "not_object": ["null", "12.5", '"ok"', "false", "[]", '[{"Asset_ID": "a"}]'],
    "no_asset": [
        "{}",
        '{"asset_id": "a"}',
        '{"Asset_ID": null}',
        '{"x": {"Asset_ID": "a"}}',
    ],
}


def messages(spark, payloads):
    return make_df(
        spark,
        "telemetry_topic",
        [{"arrived_at": at(0), "payload": p} for p in payloads],
    )


def test_invalid_messages_are_dead_lettered_with_reason(spark):
    expected = [
        (payload, reason)
        for reason, payloads in REJECTED.items()
        for payload in payloads
    ]
    invalid_df = messages(spark, [payload for payload, _ in expected])
    assert_rows_equal(dead_letters(invalid_df).select("payload", "reason"), expected)
    assert decode_records(invalid_df).isEmpty()


def verdict_of_python(payload):
    try:
        value = json.loads(payload, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(value, dict):
        return "not_object"
    return "no_asset" if value.get("Asset_ID") is None else None


@pytest.mark.parametrize(
    "columns", [(), ("asset_id",)], ids=["all fields", "most skipped"]
)
def test_fuzzed_payload_validation_matches_python_json_parser(spark, columns):
    # Fuzz a synthetic payload by mutating it at random positions.
    valid_payload = '{"Latitude":[-1.5e3,{"a":null}],"Asset_ID":"V\\u00e4n","x":"\\n","Timestamp":true}'
    rng = Random(11)

    def mutate(text):
        index = rng.randrange(len(text) + 1)
        replacement = rng.choice(
            ["", "NaN", *"{}[]\",:\\ \t\n\x00\x0c\ufeff01-+.eEu/'"]
        )
        return text[:index] + replacement + text[index + rng.choice([0, 1, 1, 7]) :]

    payloads = [
        mutate(rng.choice([valid_payload, mutate(valid_payload)])) for _ in range(6000)
    ]
    expected_reasons = list(enumerate(map(verdict_of_python, payloads), start=1))
    messages_df = messages(spark, payloads)
    assert_rows_equal(
        dead_letters(messages_df).select("msg_offset", "reason"),
        [row for row in expected_reasons if row[1]],
    )
    valid_offsets = [(offset,) for offset, reason in expected_reasons if not reason]
    assert_rows_equal(
        decode_records(messages_df, *columns).select("msg_offset"), valid_offsets
    )


def test_unexpected_field_values_do_not_reject_record(spark):
    valid_df = messages(
        spark,
        [
            ' {"Asset_ID": "", "Waiting_Time": " 1.5 ", "Logistics_Delay": "yes"}\n',
            '{"Asset_ID": "x", "Asset_ID": "K\\u00fchl ", "Waiting_Time": 7, "Logistics_Delay": 1}',
            '{"Asset_ID": 17, "Waiting_Time": [3, 4], "logistics_delay": "1", "Timestamp": "soon"}',
            json.dumps(
                {"note": "x" * 100_000, "Asset_ID": True, "Logistics_Delay": 1.0}
            ),
        ],
    )
    assert_rows_equal(
        decode_records(valid_df).select(
            "asset_id", "waiting_time", "logistics_delay", "event_time"
        ),
        [
            ("", 1.5, None, None),
            ("Kühl ", 7.0, 1, None),
            ("17", None, None, None),
            ("true", None, None, None),
        ],
    )
    assert dead_letters(valid_df).isEmpty()


def test_unquoted_number_overflowing_double_decodes_as_infinity(spark):
    values = ["1e999", "-1e999", '"1e999"', r'"\"Infinity\""']
    message_rows = [
        {"payload": f'{{"Asset_ID": "a", "Waiting_Time": {value}}}'} for value in values
    ]
    records_df = decode_records(make_df(spark, "telemetry_topic", message_rows))
    infinity = float("inf")
    expected = enumerate([infinity, -infinity, infinity, None], start=1)
    assert_rows_equal(records_df.select("msg_offset", "waiting_time"), expected)


def test_kafka_offsets_stay_unique_across_partitions(spark):
    records = [
        (partition, offset, at(0), "Kühl".encode())
        for partition in (0, 1)
        for offset in (0, 2**40)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = from_kafka(spark.createDataFrame(records, schema)).drop("origin")
    assert ", ".join(map(" ".join, messages_df.dtypes)) == MESSAGE_SCHEMA
    assert len({row.msg_offset for row in messages_df.collect()}) == 4
    assert messages_df.first().payload == "Kühl"


def test_kafka_starting_offsets_default_to_latest_and_can_be_overridden():
    assert (
        KafkaTopic("broker:9092", "telemetry").source_options()["startingOffsets"]
        == "latest"
    )
    topic = KafkaTopic("broker:9092", "telemetry", "earliest", 5_000_000)
    assert (topic.source_options()["startingOffsets"], topic.max_files_per_batch) == (
        "earliest",
        5,
    )


def test_to_kafka_orders_messages_by_offset_per_asset(spark):
    message_rows = [
        make_message(minute, f"Van_{minute % 3}") | {"msg_offset": minute}
        for minute in range(30)
    ]
    kafka_rows = to_kafka(
        make_df(spark, "telemetry_topic", message_rows[::-1])
    ).collect()
    assert [row.value for row in kafka_rows if row.key == "Van_1"] == [
        m["payload"] for m in message_rows[1::3]
    ]


def test_offset_chunks_are_bounded_ordered_and_skip_gaps(spark):
    offsets = [-1, 0, 1, 2, 2**40, 2**40 + 3]
    messages_df = make_df(
        spark, "telemetry_topic", [make_message(0) | {"msg_offset": n} for n in offsets]
    )
    chunks = [
        sorted(row.msg_offset for row in chunk_df.collect())
        for chunk_df in iter_offset_chunks(messages_df, 3)
    ]
    assert chunks == [[-1, 0, 1], [2], [2**40], [2**40 + 3]]
