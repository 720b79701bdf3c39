"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic.

Activity values are multiples of 0.25, so that sums are exact and ties occur with centres, splits and thresholds.
"""

import datetime
import json
import math
import random

from cdrwatch.schema import ACTIVITIES, DAY_MS, HOUR_MS, MINUTE_MS, SLOT_MS

MARCH_22_MS = 1_711_065_600_000
APRIL_1_MS = MARCH_22_MS + 10 * DAY_MS
APRIL_6_MS = APRIL_1_MS + 5 * DAY_MS
HOT_SQUARE = 13

INVALID_LINES = [
    "",
    "square_id\ttime\tcountry\tsms_in\tsms_out\tcall_in\tcall_out\tinternet",
    "3\t\t39\t1\t\t\t\t",
    f"3,{APRIL_1_MS},39,1,1,1,1,1",
    f"5\t{APRIL_1_MS}\t39",
    f"6\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1\t9",
    f"6\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1\t",
    "4\t2024-04-01T00:00\t39\t1\t1\t1\t1\t1",
    f"4.0\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1",
    f"9223372036854775808\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1",
    f"4\t{APRIL_1_MS}\t2147483648\t1\t1\t1\t1\t1",
    f" 4\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1",
    f"٤\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t1",
    *(
        f"4\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t{bad_value}"
        for bad_value in [
            "abc",
            "NaN",
            "-Infinity",
            "1e999",
            "12,5",
            "1.2.3",
            ".",
            "-",
            "1e",
            "1d",
            "0x10",
            '"1"',
            "1 ",
            "1\x85",
        ]
    ),
    "x" * 50_000,
    f"4\t{APRIL_1_MS}\t39\t1\t1\t1\t1\t{'9' * 50_000}x",
]
EDGE_CASE_LINES = [
    f"\t{APRIL_1_MS}\t\t\t\t\t\t",
    f"+7\t+{APRIL_1_MS}\t-1\t.5\t1.\t+2.5E-01\t-0.0\t1e-999",
    f"0007\t{APRIL_1_MS + HOUR_MS - 1}\t2147483647\t15E-01\t0\t0\t0\t0",
    f"7\t{APRIL_1_MS + HOUR_MS - 1}\t2147483647\t1.5\t\t\t\t",
    f"-9223372036854775808\t{APRIL_1_MS}\t-2147483648\t999999999\t\t\t\t",
    "1\t0\t28\t1\t1\t1\t1\t1",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "[]",
    "{}",
    '[{"square_id": 1}]',
    '{"square_id": 1, "sms_in": ',
    '{"square_id": 1} trailing',
    '{"square_id": 1}{"square_id": 2}',
    '{"square_id": 1},{"square_id": 2}',
    "{'square_id': 1}",
    '{"square_id": 1, "is_anomaly": TRUE}',
    ' {"square_id": 1, "SQUARE_ID": "2.9", "Square_Id": -2.5}\n',
    '{"sms_in": 1, "SMS_IN": null, "sms_out": "n/a", "call_in": "1e999",'
    ' "call_out": true, "internet": [1], "error": " 1"}',
    '{"meta": {"error": 5, "is_anomaly": true}, "note": "say \\"true\\"", "\\u0054ime": "1711785600000.0"}',
    '{"is_anomaly": "true", "square_id": 2}',
    '{"is_anomaly": 1, "square_id": 2}',
    '{"IsAnomaly": true, "is_anomaly": false, "square_id": 2}',
    '{"is_anomaly": true, "IS_ANOMALY": false, "square_id": 2}',
    '{"square_id": 1e19, "country": 3e9, "error": "-1.5E2"}',
    '{"sms_in": 0.3125, "sms_out": 0, "call_in": 1245, "call_out": 0, "internet": 1.005, "time": 1711782000000}',
    '{"sms_in": -0.3125, "sms_out": 0, "call_in": 999.5, "call_out": 0,'
    ' "internet": 0.00001235, "time": 1711806000999.9}',
]


def _ms_to_datetime(time_ms: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        milliseconds=time_ms
    )


def _make_record(rng: random.Random, start_ms: int, n_days: int) -> tuple:
    time_ms = (
        start_ms
        + rng.randrange(n_days * 144) * SLOT_MS
        + rng.choice([0, 0, 0, 0, 1, SLOT_MS - 1])
    )
    load_factor = 1 if time_ms % DAY_MS < 7 * HOUR_MS else 8
    activities = [
        None if rng.random() < 0.2 else load_factor * rng.randrange(20) / 4
        for _ in ACTIVITIES
    ]
    square_id = (
        HOT_SQUARE if rng.random() < 1 / 3 else rng.choice([*range(1, 13), 99, None])
    )
    return (square_id, time_ms, rng.choice([28, 28, 28, 39, 0, None]), *activities)


def _make_spike(square_id: int, time_ms: int, magnitude: float = 5_000.0) -> tuple:
    return (square_id, time_ms, 28, None, None, None, None, magnitude)


def _line(record: tuple) -> str:
    return "\t".join("" if value is None else str(value) for value in record)


def _make_records(rng: random.Random) -> list[tuple]:
    records = [_make_record(rng, MARCH_22_MS, 2) for _ in range(500)]
    records += [_make_record(rng, MARCH_22_MS + 3 * DAY_MS, 3) for _ in range(700)]
    midnight = MARCH_22_MS + DAY_MS
    # A surge spanning several squares and midnight, isolated spikes, and spikes outside the grid or with no peer rows.
    records += [
        _make_spike(square_id, midnight + (step - 3) * SLOT_MS)
        for step, square_id in enumerate([1, 1, 2, 2, 6, 7, 12])
    ]
    records += [
        _make_spike(1, midnight - 3 * SLOT_MS),
        _make_spike(4, midnight),
        _make_spike(99, midnight),
        _make_spike(77, midnight),
    ]
    records += [(5, midnight + 9 * HOUR_MS, 28, 900.0, 900.0, 0.0, 0.0, 900.0)]
    # Boundary cases: exactly at the production model's threshold, and equidistant from two centres.
    records += [
        _make_spike(3, MARCH_22_MS + 12 * HOUR_MS, 220.0),
        _make_spike(3, MARCH_22_MS + 3 * HOUR_MS, 10.0),
    ]
    records += [
        (8, midnight, 28, bad_value, 1.0, None, None, None)
        for bad_value in (math.nan, math.nan, math.inf, -math.inf, -40.0)
    ]
    records += [
        (8, midnight, 28, zero, None, None, None, None) for zero in (0.0, -0.0, None)
    ]
    records += [
        (None, None, None, *[None] * 5),
        (8, None, 28, *[1.0] * 5),
        (2**40, midnight - 1, -1, *[0.25] * 5),
    ]
    records += [
        (50, MARCH_22_MS + hours * HOUR_MS + offset_ms, 28, *[1.0] * 5)
        for hours, offset_ms in [(1, 0), (13, 0), (25, -1), (60, 0)]
    ]
    records += records[:30] + [records[0]] * 40
    rng.shuffle(records)
    return [
        (97 * i if i % 9 == 0 else 1_000_003 + 5 * i, *record)
        for i, record in enumerate(records)
    ]


def _make_lines(rng: random.Random, records: list[tuple]) -> list[tuple]:
    corrections = [
        _line((*record[1:4], 1.0, 2.0, None, None, 3.0))
        for record in records[:12]
        if record[2]
    ]
    files = {
        "cdr-2024-04-01.txt": [
            *INVALID_LINES,
            *corrections,
            *corrections[:2],
            *(_line(_make_record(rng, APRIL_1_MS, 1)) for _ in range(900)),
        ],
        "cdr-2024-04-02 (nothing valid).txt": INVALID_LINES[:5],
        "cdr-2024-04-03=100%.txt": [*corrections[5:], *EDGE_CASE_LINES[:4]],
    }
    rows = [(file_name, line) for file_name, lines in files.items() for line in lines]
    return [(3 * i, *row) for i, row in enumerate(rows)]


def _make_messages(rng: random.Random) -> list[tuple]:
    noon = APRIL_6_MS + 12 * HOUR_MS
    arrivals = [
        (record[1] + SLOT_MS, _line(record))
        for record in (_make_record(rng, APRIL_6_MS, 2) for _ in range(400))
    ]
    arrivals += [
        (APRIL_6_MS + rng.randrange(2 * DAY_MS), line)
        for line in INVALID_LINES + EDGE_CASE_LINES
    ]
    # Two incidents merged by a late message; gaps of exactly 30 minutes and just over; a surge spanning midnight.
    arrivals += [
        (noon, _line(_make_spike(1, noon))),
        (noon + HOUR_MS, _line(_make_spike(1, noon + HOUR_MS, 9_000.0))),
    ]
    arrivals += [(noon + 30 * HOUR_MS, _line(_make_spike(1, noon + 30 * MINUTE_MS)))]
    arrivals += [
        (noon, _line(_make_spike(2, noon + offset_ms)))
        for offset_ms in (0, 30 * MINUTE_MS, HOUR_MS + 1)
    ]
    arrivals += [
        (noon, _line(_make_spike(square_id, APRIL_6_MS + DAY_MS + 5 * MINUTE_MS)))
        for square_id in (1, 2, 2, 11, 11, 11, 99)
    ]
    arrivals += [
        (arrival_ms + rng.choice([1, DAY_MS]), line)
        for arrival_ms, line in arrivals[:25]
    ]
    suffixes = ["", "\n", "\r\n", "\rignored", "\nsecond\tline"]
    rows = [
        (
            _ms_to_datetime(arrival_ms),
            rng.choice([None, "key"]),
            line + rng.choice(suffixes),
        )
        for arrival_ms, line in arrivals
    ]
    rows += [
        (_ms_to_datetime(noon), None, None),
        (_ms_to_datetime(noon), None, f"\n{EDGE_CASE_LINES[0]}"),
        (_ms_to_datetime(APRIL_6_MS - 9 * HOUR_MS), None, "lone junk"),
    ]
    return [
        (10**14 + 7 * i, *row)
        for i, row in enumerate(sorted(rows, key=lambda row: row[0]))
    ]


def _make_results(rng: random.Random, records: list[tuple]) -> list[tuple]:
    payloads = list(EDGE_CASE_PAYLOADS)
    for _, square_id, time_ms, country, *activities in [*records[:150], *records[:10]]:
        values = [
            float(square_id or 0),
            time_ms,
            float(country or 0),
            *(value or 0.0 for value in activities),
            rng.random(),
        ]
        fields = dict(
            zip(["square_id", "time", "country", *ACTIVITIES, "error"], values)
        )
        if rng.random() < 0.05:
            fields["square_id"] += 0.5
        if rng.random() < 0.3:
            fields = {key.capitalize(): str(value) for key, value in fields.items()}
        payloads.append(
            json.dumps(
                {**fields, rng.choice(["is_anomaly", "IsAnomaly"]): rng.random() < 0.2}
            )
        )
    rng.shuffle(payloads)
    rows = [
        (5 * i, _ms_to_datetime(APRIL_1_MS), payload)
        for i, payload in enumerate(payloads)
    ]
    return rows + rows[::17] + rows[-2:]


def build() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    records = _make_records(rng)
    grid = [
        (
            n,
            (n - 1) % 4 - 2,
            (n - 1) // 4 - 1,
            -41 + n / 64,
            28 + n / 32,
            "north" if n < 7 else "North",
        )
        for n in range(1, 11)
    ]
    grid += [
        (11, 0, 1, None, 28.0, None),
        (12, 1, 1, math.nan, 28.0, None),
        (HOT_SQUARE, 1, 1, -40.0, 29.0, ""),
    ]
    centres_by_model = {
        "v1": [
            (0, 15.0, 3.0),
            (1, 5.0, 3.0),
            (2, 60.0, 12.0),
            (4, 60.0, 12.0),
            (7, 110.0, 18.5),
            (8, 170.0, 12.0),
            (9, -900.0, 0.0),
        ],
        "v2": [(0, 80.0, 14.0), (1, 8.0, 3.0), (2, 5_000.0, 0.0)],
        "v3": [(0, 50.0, 12.0)],
    }
    # Tree 1 is missing a child, tree 2 a split value and tree 3 a feature, which makes its other nodes unreachable.
    forest = [
        (0, 1, "total", 20.0, 1),
        (0, 2, "utc_hour", 6.0, 1),
        (0, 3, "utc_hour", 6.5, 1),
    ]
    forest += [
        (0, 4, None, None, 1),
        (0, 5, None, None, 0),
        (0, 6, None, None, 0),
        (0, 7, None, None, 1),
    ]
    forest += [
        (1, 1, "total", 0.0, 0),
        (1, 3, "total", 64.0, 0),
        (1, 6, "total", 100.0, 0),
    ]
    forest += [(1, 12, None, None, 1), (1, 13, None, None, 0)]
    forest += [
        (2, 1, "total", -math.inf, 0),
        (2, 2, None, None, 0),
        (2, 3, "utc_hour", None, 1),
        (2, 6, None, None, 0),
    ]
    forest += [(3, 1, None, 5.0, 0), (3, 2, None, None, 1), (3, 2**40, "total", 1.0, 1)]
    return {
        "cdr_records": records,
        "cdr_lines": _make_lines(rng, records),
        "cdr_messages": _make_messages(rng),
        "result_messages": _make_results(rng, records),
        "grid_squares": grid,
        "coordinate_lines": [
            *(("wide", n, f"{-30 - n}.5, {140 + n}.25") for n in range(4)),
            *(("city", 2 * n, f"-33.{n + 1},151.{n + 1}") for n in range(5)),
            *(
                ("city", 2 * n + 1, text)
                for n, text in enumerate(["", "lat,lon", "1,2,3", "NaN,1", "1e999,1"])
            ),
        ],
        "kmeans_models": [
            ("v1", _ms_to_datetime(APRIL_6_MS + 2 * HOUR_MS), 2_500.0),
            ("v2", _ms_to_datetime(APRIL_6_MS + 12 * HOUR_MS), 900.0),
            ("v3", _ms_to_datetime(APRIL_6_MS + 12 * HOUR_MS), 6_400.0),
        ],
        "model_centres": [
            (name, *centre)
            for name, centres in centres_by_model.items()
            for centre in centres
        ],
        "forest_nodes": forest,
    }
