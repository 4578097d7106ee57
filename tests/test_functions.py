"""Test column expressions against hand-calculated values. Malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, greatest, lit, parse_json, struct

from aqcast.functions import display, times
from aqcast.functions.arrays import array_sum, array_scan
from aqcast.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    parse_json_strict,
)
from aqcast.functions.numbers import finite_max, parse_number, parse_numbers
from aqcast.functions.traffic import congestion_level
from aqcast.sources.schemas import TRAFFIC_SPEEDS_TYPE

ROME_DST_GAP_TIME = datetime(2024, 3, 31, 2, 30, 0, 500000)

VALID_NUMBER_CASES = {
    "1.6": 1.6,
    " -2 ": -2.0,
    "+.5": 0.5,
    "3.": 3.0,
    "1.2e1": 12.0,
    "12345678901234567890": 12345678901234567890.0,
}
INVALID_NUMBER_STRINGS = [
    "",
    " ",
    ".",
    "-",
    "3,5",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "-1e999",
    "1d",
    "0x1p3",
]
INVALID_NUMBER_STRINGS += ["1\n", "\t1", "1 2", "1e", "--1", "٣", None]


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, value_type="string"):
        df = spark.createDataFrame(enumerate(values), f"i int, value {value_type}")
        return [
            row[1] for row in sorted(df.select("i", column_fn(col("value"))).collect())
        ]

    return evaluate


def test_parse_number_accepts_only_valid_strings(apply):
    expected = [*VALID_NUMBER_CASES.values(), *[None] * len(INVALID_NUMBER_STRINGS)]
    assert (
        apply(parse_number, [*VALID_NUMBER_CASES, *INVALID_NUMBER_STRINGS]) == expected
    )


def test_parse_numbers_matches_elementwise_parsing(apply):
    arrays = [["7", text] for text in [*VALID_NUMBER_CASES, *INVALID_NUMBER_STRINGS]]
    expected = [[7.0, VALID_NUMBER_CASES.get(text)] for _, text in arrays]
    assert apply(parse_numbers, [*arrays, [], None], "array<string>") == [
        *expected,
        [],
        None,
    ]


def test_parse_hour_key_accepts_only_valid_keys(apply):
    valid = {
        "2023-06-17:5": datetime(2023, 6, 17, 5),
        "2024-03-31:02": datetime(2024, 3, 31, 2),
    }
    invalid = [
        "2024-02-30:01",
        "2024-03-01:24",
        "2024-3-01:01",
        "2024-03-01:001",
        "2024-03-01:1\n",
        "",
    ]
    assert apply(times.parse_hour_key, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_iso_time_accepts_only_valid_timestamps(apply):
    valid = [
        "2024-03-31T02:30:00",
        "2024-03-31T02:30:00.5",
        "2024-03-31T02:30:00.000001",
    ]
    invalid = [
        "2024-03-31 02:30:00",
        "2024-03-31T02:30:00Z",
        "2024-03-31T02:30:60",
        "2024-03-31",
    ]
    invalid += [
        "2024-03-31T24:00:00",
        "2024-03-31T02:30:00.",
        "2024-03-31T02:30:00.1234567",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert apply(times.parse_iso_time, valid + invalid) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.floor_hour, datetime(2024, 3, 31, 2)),
        (lambda ts: times.hour_keys(ts, 2), ["2024-03-31:02", "2024-03-31:03"]),
        (times.iso_text, "2024-03-31T02:30:00.500000"),
        (times.day_name, "Sunday"),
        (times.epoch_micros, 1_711_852_200_500_000),
        (lambda ts: times.from_epoch_micros(times.epoch_micros(ts)), ROME_DST_GAP_TIME),
        (lambda ts: ts == times.time_literal(ROME_DST_GAP_TIME), True),
    ],
)
def test_timestamp_in_session_timezone_dst_gap_is_preserved(apply, function, expected):
    assert apply(function, [ROME_DST_GAP_TIME], "timestamp_ntz") == [expected]


def test_time_labels_at_month_end(apply):
    def format_labels(ts):
        local_label = display.clock_label(times.to_local_time(ts, "Europe/Rome"))
        return array(
            display.fixed_offset_label(display.label_parts(ts), lit(0)), local_label
        )

    assert apply(
        format_labels,
        [datetime(2023, 6, 30, 22), datetime(2024, 1, 5, 7)],
        "timestamp_ntz",
    ) == [
        ["0.00 31/6/2023", "0.00 1/7/2023"],
        ["9.00 5/1/2024", "8.00 5/1/2024"],
    ]


def test_aqi_band_lower_bounds_are_exclusive(apply):
    values = [1.0, 50.0, 50.9, 70.0, 100.0, 100.1, 150.0, 200.0, 200.1]
    assert apply(display.aqi_band, values, "double") == [0, 0, 1, 1, 2, 3, 3, 4, 5]


def test_congestion_is_not_clamped(apply):
    speed_pairs = [
        (40.0, 50.0),
        (60.0, 50.0),
        (0.0, 50.0),
        (40.0, 0.0),
        (math.nan, 50.0),
        None,
    ]
    assert apply(congestion_level, speed_pairs, TRAFFIC_SPEEDS_TYPE) == [
        0.2,
        -0.2,
        1.0,
        None,
        None,
        None,
    ]


def test_parse_json_strict_requires_a_single_well_formed_object(apply):
    valid = ["{}", ' {"a": 1}\r\n', '{"b": {"c": 1, "c": 2}}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]}',
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"b": [1,,2]}']
    invalid += ['[{"a": 1}]', '"a"', "null", "", None]
    is_parsed = apply(
        lambda text: parse_json_strict(text, "struct<a: variant>").isNotNull(),
        valid + invalid,
    )
    assert is_parsed == [True] * len(valid) + [False] * len(invalid)


def test_json_extractors_respect_value_types(apply):
    def extract_typed_values(text):
        variant = parse_json(text)
        return struct(json_string(variant), json_integer(variant), json_number(variant))

    assert apply(
        extract_typed_values, ['"7"', "7", "7.0", "7e0", "true", "[7]", "null"]
    ) == [
        ("7", None, None),
        (None, 7, 7.0),
        (None, None, 7.0),
        (None, None, 7.0),
        *[(None, None, None)] * 3,
    ]


def test_array_aggregates_skip_missing_values(apply):
    assert apply(array_sum, [[1.0, None, 2.0], [None], []], "array<double>") == [
        3.0,
        None,
        None,
    ]
    assert apply(finite_max, [[1.0, math.nan, math.inf], [None]], "array<double>") == [
        1.0,
        None,
    ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.floats(-50, 50), max_size=45), min_size=1, max_size=20))
def test_array_scan_matches_python_loop(spark, arrays):
    arrays += [[1.0] * length for length in (0, 13, 14, 15, 28)]
    scan_col = array_scan(
        col("items"), lit(5), lambda acc, x: greatest(acc + x, lit(1.0))
    )
    df = spark.createDataFrame([(items,) for items in arrays], "items array<double>")
    for items, actual in df.select("items", scan_col).collect():
        expected = [5.0]
        for item in items:
            expected.append(max(1.0, expected[-1] + item))
        assert actual == expected
