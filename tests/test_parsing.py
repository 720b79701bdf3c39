"""Tests for parsing CDR lines, result messages and coordinate lists. All malformed input is synthetic."""

import json
import math
import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from cdrwatch.plans.inputs import Inputs
from cdrwatch.schema import FIELDS
from cdrwatch.sources.coordinates import parse_coordinates, read_coordinate_files
from cdrwatch.sources.lines import (
    first_line_sql,
    find_invalid_lines,
    parse_messages,
    read_line_files,
)
from cdrwatch.sources.results import decode_results
from cdrwatch.sources.scratch import create_local_df
from tests.helpers import assert_same_rows, session_settings
from tests.odd_tables import EDGE_CASE_PAYLOADS

REFERENCE_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def make_payloads_df(spark, payloads):
    return create_local_df(spark, enumerate(payloads), "place int, payload string")


def generate_mutations(texts, alphabet, count):
    """Yield `count` randomly chosen texts, each with up to two characters inserted, replaced or removed."""
    rng = random.Random(3)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def test_parses_fields_and_reject_reasons(spark):
    time_ms = 1_386_028_800_000
    cases = {
        f"1\t{time_ms}\t39\t1\t2\t3\t4\t5": (
            None,
            8,
            1,
            time_ms,
            39,
            1.0,
            2.0,
            3.0,
            4.0,
            5.0,
        ),
        f"\t{time_ms}\t\t\t\t\t\t9.7E-04\r\nrest": (
            None,
            8,
            None,
            time_ms,
            None,
            None,
            None,
            None,
            None,
            0.00097,
        ),
        "3\t\t39\t1\t\t\t\t": ("no_time", 8),
        f"\n1\t{time_ms}\t39\t1\t2\t3\t4\t5": ("no_time", 1),
        None: ("no_time", 1),
        f"x\t{time_ms}\t39": ("field_count", 3),
        f"4\t{time_ms}\t39\tabc\t1\t1\t1\t1": ("bad_number", 8),
        f"4\t{time_ms}\t39\t1e999\t1\t1\t1\t1": ("bad_number", 8),
    }
    rows = (
        parse_messages(make_payloads_df(spark, cases))
        .orderBy("place")
        .select("reason", "n_fields", *FIELDS)
        .collect()
    )
    assert [
        row[: len(expected)] for row, expected in zip(rows, cases.values())
    ] == list(cases.values())


def reference_reject_reason(payload):
    fields = re.split("[\r\n]", payload)[0].split("\t")
    if len(fields) < 2 or not fields[1]:
        return "no_time"
    if len(fields) != 8:
        return "field_count"
    for field, bits in zip(fields, (64, 64, 32)):
        if field and not (
            re.fullmatch("[+-]?[0-9]+", field)
            and -(2 ** (bits - 1)) <= int(field) < 2 ** (bits - 1)
        ):
            return "bad_number"
    if any(
        field
        and not (
            re.fullmatch(REFERENCE_DECIMAL_PATTERN, field)
            and math.isfinite(float(field))
        )
        for field in fields[3:]
    ):
        return "bad_number"
    return None


def test_fuzzed_lines_match_reference_parser(spark):
    lines = [
        "9223372036854775807\t1712361600000\t2147483647\t0.5\t\t1e30\t-.5\t7.\n",
        "\t1\t\t\t\t\t\t",
    ]
    payloads = list(generate_mutations(lines, '\t\n\r 019+-.eEdfx,"٣\x00', 5_000))
    rows = parse_messages(make_payloads_df(spark, payloads)).orderBy("place").collect()
    assert [row.reason for row in rows] == [
        reference_reject_reason(payload) for payload in payloads
    ]
    for row in (row for row in rows if row.reason is None):
        fields = re.split("[\r\n]", row.payload)[0].split("\t")
        expected = [
            field_type(field) if field else None
            for field_type, field in zip([int] * 3 + [float] * 5, fields)
        ]
        assert [row[name] for name in FIELDS] == expected


def test_fast_path_validation_finds_all_invalid_lines(spark):
    lines = [
        "999999999999999999\t1712361600000\t999999999\t0.5\t\t1e30\t-9.7E-04\t7",
        "\t1\t\t\t\t\t\t",
    ]
    lines += [
        f"1\t1\t1\t\t\t\t\t{'9' * digits}e{exponent}"
        for digits in (99, 210, 309)
        for exponent in (0, 99, 308)
    ]
    payloads = list(generate_mutations(lines, "\t\n\r 019+-.eE", 5_000))
    rejected = (
        find_invalid_lines(make_payloads_df(spark, payloads), first_line_sql("payload"))
        .select("place", "reason")
        .collect()
    )
    assert dict(rejected) == {
        i: reason
        for i, payload in enumerate(payloads)
        if (reason := reference_reject_reason(payload))
    }


def refuse_constant(name):
    raise ValueError(f"{name} is not JSON")


def reference_decode_result(payload):
    try:
        pairs = json.loads(
            payload,
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=refuse_constant,
        )
    except (TypeError, ValueError):
        pairs = None
    fields = (
        {key.lower(): value for key, value in pairs} if isinstance(pairs, tuple) else {}
    )

    def parse_number(key, bits=None):
        value = fields.get(key)
        if isinstance(value, str) and re.fullmatch(REFERENCE_DECIMAL_PATTERN, value):
            value = float(value)
        if not isinstance(value, float) or not math.isfinite(value):
            return None
        if bits is None:
            return value
        return (
            math.floor(value) if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
        )

    is_anomaly = fields.get("is_anomaly") is True or fields.get("isanomaly") is True
    numbers = (
        parse_number("square_id", 64),
        parse_number("country", 32),
        parse_number("sms_in"),
        parse_number("error"),
    )
    return (isinstance(pairs, tuple), *numbers, is_anomaly)


def test_fuzzed_results_match_reference_decoder(spark):
    valid_payloads = [
        '{"square_id": 13.0, "Country": "28", "sms_in": -1.5e2, "SMS_IN": "7", "error": 0, "IsAnomaly": true}',
        '{"m": {"error": [1, "true"]}, "error": "2", "is_anomaly": "true", "sms_in": null}',
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        '{"error": NaN, "sms_in": -Infinity}',
        *generate_mutations(valid_payloads, '{}[]",:\\ 01.eT\t', 5_000),
    ]
    decoded_df = decode_results(make_payloads_df(spark, payloads)).orderBy("place")
    rows = decoded_df.select(
        "readable", "square_id", "country", "sms_in", "error", "is_anomaly"
    ).collect()
    assert [
        (payload, tuple(row))
        for payload, row in zip(payloads, rows)
        if tuple(row) != reference_decode_result(payload)
    ] == []


def test_crafted_payloads_cannot_spoof_valid_json_or_anomaly_flag(spark):
    cases = {
        '{"sms_in":1},null] junk': (False, None, False),
        '{"sms_in":1},{"end":""}] junk': (False, None, False),
        '{"sms_in":NaN,"sms_out":2}': (False, None, False),
        '{"sms_in":1,"is_anomaly":"\\u0074rue"}': (True, 1.0, False),
        '{"sms_in":1,"note":"\\u0074rue","is_anomaly":true}': (True, 1.0, True),
    }
    decoded_df = decode_results(make_payloads_df(spark, list(cases))).orderBy("place")
    assert decoded_df.select("readable", "sms_in", "is_anomaly").collect() == list(
        cases.values()
    )


def test_flat_result_decoding_matches_json_parser(spark, sample_folder):
    messages_df = Inputs(spark, sample_folder).table("result_messages")
    indented_df = messages_df.withColumn("payload", concat(lit("\n  "), "payload"))
    assert_same_rows(decode_results(messages_df), decode_results(indented_df))


def test_large_ids_preserve_precision(spark):
    payloads = [
        '{"square_id": 9007199254740993}',
        '{"square_id": "9223372036854775807.5"}',
        '{"square_id": 9223372036854775808}',
    ]
    rows = decode_results(make_payloads_df(spark, payloads)).orderBy("place").collect()
    assert [row.square_id for row in rows] == [2**53 + 1, 2**63 - 1, None]


@pytest.mark.parametrize("block_bytes", [200, 2**27])
def test_lines_are_numbered_per_file(spark, tmp_path, block_bytes):
    files = {
        "a+b 100%.txt": [f"line {n}" for n in range(300)],
        "b.txt": ["", "x\ty", '"quoted'],
        "c.txt": ["last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = read_line_files(spark, str(tmp_path)).collect()
    expected = [
        (n, name, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_parses_coordinate_files(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("-24.5, 134.25\nlat,lon\n\n-30,140\n")
    (tmp_path / "city.csv").write_text("-33.75,151.0\n1,2,3\nNaN,1\n-33.75,151.0\n")
    lines_df = read_coordinate_files(
        spark, {pool: str(tmp_path / f"{pool}.csv") for pool in ("wide", "city")}
    )
    assert sorted(map(tuple, parse_coordinates(lines_df).collect())) == [
        ("city", 0, -33.75, 151.0),
        ("city", 3, -33.75, 151.0),
        ("wide", 0, -24.5, 134.25),
        ("wide", 3, -30.0, 140.0),
    ]
