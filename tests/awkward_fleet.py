"""Synthetic fleet data with a high density of edge cases.

Timestamps use coarse intervals, so ties and boundary values are frequent. The data is skewed: one
asset produces a third of all rows, many with the same timestamp. Positions cluster around the
poles, the antimeridian and the origin. All malformed lines, payloads and responses are synthetic.
"""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from random import Random

from haulscope.schemas import READING_COLUMNS, READING_HEADERS
from tests.tables import make_export_lines, format_tracker_timestamp

NAN, INF = float("nan"), float("inf")

ASSETS = ["Rig_7"] * 5 + [
    "Van_1",
    "Van_1",
    "van_1",
    "Van_1 ",
    "Kühl_2",
    "Kühl_2",
    "",
    None,
]
SHIPMENT_STATUSES = (
    ["In Transit"] * 7 + ["Delivered"] * 3 + ["Loading", "in transit", "", None]
)
TRAFFIC_STATUSES = ["Heavy"] * 8 + ["Clear", "Clear", "Moderate", "Heavy ", None]
REASONS = [
    "Storm",
    "Storm",
    "Dock Queue",
    "None",
    "none",
    "None ",
    "",
    None,
    'a, "b" 渋滞',
    "Ünï",
    "🚧",
]
UTILIZATIONS = [0.0, -0.0, 0.125, 12.5, 50.0, 77.25, 100.0, 100.5, -1.0, None]

HUBS = [
    (45.0, 0.0),
    (45.25, 0.35),
    (0.0, 0.0),
    (66.0, 180.0),
    (89.95, 30.0),
    (-90.0, 0.0),
]
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.05),
    (-0.04, 0.15),
    (91.0, 181.0),
    (None, None),
    (45.0, None),
    (NAN, 1.0),
    (66.0, -180.0),
    (66.0, 180.0),
    (90.0, 77.0),
    (-90.0, -10.0),
    (12.0, 12.0),
]

EDGE_CASE_NUMBERS = [
    "n/a",
    "12 min",
    "14,5",
    "80.5%",
    " 1.5 ",
    "2e1",
    "nan",
    "-INF",
    "+7",
    ".5",
    "5.",
    "1d",
    "0x10",
    "1_000",
    "3000000000",
    " ",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-3-4 8:00:00",
    "2024-03-04T08:00:00",
    "2024-03-04 24:00:00",
    "2024-03-04 08:00:00 ",
    "2024-03-04",
    "",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\n",
    "null",
    "123",
    '"ok"',
    "true",
    "[]",
    '[{"Asset_ID": "Van_1"}]',
    "PING",
    "{}",
    '{"asset_id": "Van_1"}',
    '{"Asset_ID": null}',
    '{"Asset_ID": "Van_1", "Asset_ID": null}',
    '{"Asset_ID": "Van_1"} and more',
    '{"Asset_ID": "Van_1"},{"Asset_ID": "Van_2"}',
    "{'Asset_ID': 'Van_1'}",
    '{"Asset_ID": "Van_',
]
GEOCODER_RESPONSE_BODIES = [
    '{"address": {"city": "Alba", "town": "Brill"}}',
    '{"address": {"city": "", "town": " "}}',
    '{"address": {"village": "Çam"}}',
    '{"address": {"county": "Dale"}, "error": null}',
    '{"address": {"city": 7, "town": ["x"], "county": "Eske"}}',
    '{"address": {"City": "Fen"}}',
    '{"address": "Gull"}',
    '{"error": "none"}',
    '{"error": {}, "address": {"city": "Holm"}}',
    "{}",
    "[]",
    "<html></html>",
    '{"address": {"city": "Ive',
    '{"address": {"city": "Jut"}}}',
    None,
]

# Activity bursts around the train/test split, a midnight boundary and the stream start times.
HISTORY_BURSTS = [
    "02-05 00:00",
    "02-18 23:00",
    "02-25 23:00",
    "03-03 10:30",
    "03-03 23:00",
]
TOPIC_BURSTS = ["03-03 11:00", "03-03 23:00", "03-04 07:00"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = Random(seed)
    history = _history(rng)
    return {
        "telemetry": history,
        "telemetry_csv": _generate_upload_lines(rng, history),
        "telemetry_topic": _topic(rng),
        "places": _places(rng),
        "geocoder_replies": _generate_geocoder_responses(rng, history),
    }


def _random_timestamp(rng: Random, bursts: list[str]) -> datetime:
    start = datetime.fromisoformat(f"2024-{rng.choice(bursts)}").replace(tzinfo=UTC)
    return start + timedelta(minutes=5 * rng.randrange(48))


def _random_position(rng: Random) -> tuple[float | None, float | None]:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_POSITIONS)
    latitude, longitude = rng.choice(HUBS[:2] * 3 + HUBS)
    latitude = max(-90.0, min(90.0, latitude + rng.randint(-3, 3) * 0.05))
    longitude += rng.randint(-3, 3) * 0.05
    return round(latitude, 2), round(longitude - 360 * (longitude > 180), 2)


def _random_reading(rng: Random, event_time: datetime | None) -> dict:
    values = (
        event_time,
        rng.choice(ASSETS),
        *_random_position(rng),
        rng.choice(SHIPMENT_STATUSES),
        rng.choice(TRAFFIC_STATUSES),
        rng.choice([*range(-1, 30), None, None, 400]),
        rng.choice(UTILIZATIONS),
        rng.choice([0, 0, 1, 1, 1, 2, None]),
        rng.choice(REASONS),
    )
    return dict(zip(READING_COLUMNS, values, strict=True))


def _history(rng: Random) -> list[dict]:
    rows = [
        _random_reading(rng, _random_timestamp(rng, HISTORY_BURSTS))
        for _ in range(1100)
    ]
    rows += [_random_reading(rng, None) for _ in range(20)]
    rows += [_random_reading(rng, datetime(1, 1, 1, tzinfo=UTC)) for _ in range(3)]
    tied_timestamp = _random_timestamp(rng, HISTORY_BURSTS)
    rows += [
        _random_reading(rng, tied_timestamp) | {"asset_id": "Rig_7"} for _ in range(150)
    ]
    rows += rng.choices(rows, k=40)
    rows += [
        rows[0] | {"asset_id": f"Odd_{value}", "asset_utilization": value}
        for value in (NAN, INF, None)
    ]
    rows += rows[-3:]
    ids = rng.sample(range(-50, 2**40), len(rows))
    return [
        row | {"reading_id": reading_id}
        for row, reading_id in zip(rows, ids, strict=True)
    ]


def _to_raw_fields(rng: Random, reading: dict) -> list[str]:
    values = (reading[column] for column in READING_COLUMNS)
    fields = [
        (
            ""
            if v is None
            else format_tracker_timestamp(v) if isinstance(v, datetime) else str(v)
        )
        for v in values
    ]
    if rng.random() < 0.15:
        fields[rng.choice([2, 3, 6, 6, 7, 8])] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.05:
        fields[0] = rng.choice(EDGE_CASE_TIMESTAMPS)
    return fields


def _generate_upload_lines(rng: Random, history: list[dict]) -> list[dict]:
    def generate_line() -> str:
        reading = _random_reading(rng, _random_timestamp(rng, TOPIC_BURSTS))
        if rng.random() < 0.3:
            existing_reading = rng.choice(history)
            reading |= {
                key: existing_reading[key] for key in ("asset_id", "event_time")
            }
        fields = _to_raw_fields(rng, reading) + ["", "x,y"]
        fields = fields[: rng.choice([10] * 20 + [1, 2, 9, 11, 12])]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return rng.choice(
            [buffer.getvalue()] * 40 + ["", "   ", "# note", ",".join(READING_HEADERS)]
        )

    files = {
        "large": [generate_line() for _ in range(300)],
        "small ü 100%": [generate_line() for _ in range(6)],
        "whole_numbers": [
            "2024-03-04 08:00:00,17,1,3000000000,,,99999999999999999999,4,1,"
        ],
        "header_only": [],
        "blank": ["", "  "],
    }
    lines = [
        row | {"line_id": 3 * index}
        for index, row in enumerate(make_export_lines(**files))
    ]
    return rng.sample(lines, len(lines))


def _topic(rng: Random) -> list[dict]:
    def generate_payload(arrival: datetime) -> str | None:
        if rng.random() < 0.08:
            return rng.choice(INVALID_PAYLOADS)
        delay = timedelta(minutes=rng.choice([0] * 8 + [5, 10, -10, 15, -15, 65, 1200]))
        fields = _to_raw_fields(rng, _random_reading(rng, arrival - delay))
        body: dict[str, object] = dict(zip(READING_HEADERS, fields, strict=True))
        if rng.random() < 0.1:
            body[rng.choice(READING_HEADERS)] = rng.choice(
                [None, 7, 2.5, [3, 4], True, {}]
            )
        if rng.random() < 0.1:
            body["extra"] = body.pop(rng.choice(READING_HEADERS))
        return json.dumps(body, ensure_ascii=rng.random() < 0.5)

    arrivals = [_random_timestamp(rng, TOPIC_BURSTS) for _ in range(520)]
    messages = [(arrival, generate_payload(arrival)) for arrival in arrivals]
    for _ in range(80):
        arrival, payload = rng.choice(messages[-30:])
        redelivery_delay = timedelta(
            milliseconds=rng.choice([0, 300_000, 600_000, 600_001, 1_800_001])
        )
        messages.append((arrival + redelivery_delay, payload))
    offsets = rng.sample(range(2**36), len(messages))
    return [
        {"msg_offset": offset, "arrived_at": arrival, "payload": payload}
        for offset, (arrival, payload) in zip(offsets, messages, strict=True)
    ]


def _places(rng: Random) -> list[dict]:
    def generate_name() -> str | None:
        return rng.choice(
            [None, None, "", " ", "Twin", "Çay", f"Town {rng.randrange(99)}"]
        )

    positions = [_random_position(rng) for _ in range(45)] + [
        (90.0, 0.0),
        (90.0, 120.0),
        (66.0, -180.0),
    ]
    positions = [
        position for position in positions + positions[:5] if position != (12.0, 12.0)
    ]
    return [
        {"place_id": place_id, "plat": plat, "plon": plon}
        | {level: generate_name() for level in ("city", "town", "village", "county")}
        for place_id, (plat, plon) in zip(
            rng.sample(range(2**34), len(positions)), positions, strict=True
        )
    ]


def _generate_geocoder_responses(rng: Random, history: list[dict]) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng, HISTORY_BURSTS[1:3]).replace(
                minute=0
            ),
            "latitude": reading["latitude"],
            "longitude": reading["longitude"],
            "http_status": rng.choice([200] * 8 + [429, None]),
            "reply_body": rng.choice(GEOCODER_RESPONSE_BODIES),
        }
        for request_id, reading in enumerate(rng.choices(history[:50], k=200))
    ]
    return rows + rng.choices(rows, k=20)
