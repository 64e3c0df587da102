import itertools
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from vitalgrid.functions import arrays, classification, codes, parsing, series, times
from vitalgrid.sources.small_tables import create_small_table


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def assert_expression_results(spark, expression, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12.0,
        "  +1.5 ": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "9600e-2": 96.0,
        "1E3": 1000.0,
        "007": 7.0,
    }
    invalid = ["", " ", ".", "-", "1e", "1e999", "-1e999", "NaN", "Infinity"]
    invalid += ["1f", "1d", "0x1p3", "12,5", "９８", "1\n", "\t1"]
    assert_expression_results(
        spark, parsing.to_number, valid | dict.fromkeys([*invalid, None])
    )


def test_to_id_accepts_up_to_18_ascii_digits(spark):
    invalid = ["9" * 19, "+1", "-1", " 1", "1.0", "", "１"]
    assert_expression_results(
        spark, parsing.to_id, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    )


def test_to_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {
        text: datetime.fromisoformat(text)
        for text in ("2204-02-29 23:59:59", "2024-03-10 02:30:00")
    }
    invalid = [
        "2200-02-29 00:00:00",
        "2201-01-01 24:00:00",
        "2201-01-01T00:00:00",
        "2201-1-1 00:00:00",
        "2201-01-01",
    ]
    assert_expression_results(spark, parsing.to_time, valid | dict.fromkeys(invalid))


def reference_csv_fields(line):
    fields, position = [], 0
    while True:
        end = position
        if line.startswith('"', position):
            while line.startswith('"', end):
                end = line.find('"', end + 1) + 1
                if end == 0:
                    return None
            text = line[position + 1 : end - 1].replace('""', '"')
        else:
            while end < len(line) and line[end] not in '",':
                end += 1
            text = line[position:end]
        fields.append(text or None)
        if end == len(line):
            return fields
        if line[end] != ",":
            return None
        position = end + 1


def test_split_csv_line_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a",', repeat=length)
    ]
    lines += ['"' + 'long "" text, ' * 20_000 + '",x', '"a",' * 20_000]
    expected = {line: reference_csv_fields(line) for line in lines}
    assert_expression_results(
        spark,
        lambda line: transform(parsing.split_csv_line(line), parsing.unquote),
        expected,
    )


def test_nearest_bin_rounds_half_hours_away_from_zero(spark):
    expected = {
        -1800: -1,
        -1799: 0,
        0: 0,
        1799: 0,
        1800: 1,
        171_000: 48,
        174_599: 48,
        174_600: 49,
        None: None,
    }
    assert_expression_results(spark, times.nearest_bin, expected, "bigint")


def test_elapsed_seconds_ignore_fractions_and_daylight_saving(spark):
    start_time = lit("2024-03-10 01:00:00.9").cast("timestamp_ntz")
    expected = {
        datetime(2024, 3, 10, 2, 30, 0, 100): 5400,
        datetime(2024, 3, 10, 4): 10_800,
    }
    assert_expression_results(
        spark,
        lambda time: times.seconds_since(start_time, time),
        expected,
        "timestamp_ntz",
    )


def test_age_rounds_to_nearest_year(spark):
    dob = datetime(1901, 1, 1)
    rounding_boundary = dob + timedelta(seconds=78_892_272)
    expected = {
        dob: 0,
        rounding_boundary - timedelta(microseconds=1): 2,
        rounding_boundary: 3,
        datetime(2201, 1, 1): 300,
        None: None,
    }
    dob_col = lit(str(dob)).cast("timestamp_ntz")
    assert_expression_results(
        spark, lambda time: times.age_in_years(dob_col, time), expected, "timestamp_ntz"
    )


def test_main_code(spark):
    assert_expression_results(
        spark,
        codes.main_code,
        {
            "E8790": "E879",
            "e8790": "e87",
            "V3000": "V30",
            "0389": "038",
            "E8": "E8",
            "": "",
        },
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 47), st.floats(-9, 9), min_size=1),
        min_size=1,
        max_size=20,
    )
)
def test_fill_functions_match_pandas(spark, observations):
    def apply_fill_functions(points):
        fill_functions = (
            series.unfilled,
            series.forward_filled,
            series.filled,
            series.filled_mean,
        )
        return struct(*[fill(points) for fill in fill_functions])

    points = [sorted(observed.items()) for observed in observations]
    results = evaluate_expression(
        spark,
        apply_fill_functions,
        points,
        "array<struct<hour_bin: int, value: double>>",
    )
    for observed, (unfilled, forward_filled, filled, mean) in zip(
        observations, results
    ):
        hourly = pd.Series(observed).reindex(range(48))
        assert unfilled == [observed.get(hour) for hour in range(48)]
        assert pd.Series(forward_filled, dtype=float).equals(hourly.ffill())
        assert filled == hourly.ffill().bfill().tolist()
        assert mean == pytest.approx(sum(filled) / 48, abs=1e-9)


def test_pad_matrix_zero_pads_without_truncating(spark):
    ragged = [[7], [1, 2, 3]]
    padded = evaluate_expression(
        spark,
        lambda m: arrays.pad_matrix(m, lit(3), lit(2)),
        [ragged],
        "array<array<int>>",
    )
    assert padded == [[[7, 0], [1, 2, 3], [0, 0]]]


def test_loss_and_probability_are_numerically_stable_for_extreme_margins(spark):
    assert_expression_results(
        spark,
        lambda margin: classification.cross_entropy(margin, lit(1)),
        {1e300: 0.0, -1e300: 1e300},
        "double",
    )
    assert_expression_results(
        spark, classification.probability, {1e300: 1.0, -1e300: 0.0, 0.0: 0.5}, "double"
    )


def test_fractions_are_ordered_beyond_double_precision(spark):
    large_int = 10**17
    fractions = [
        (large_int - 1, large_int),
        (large_int, large_int + 1),
        (1, 3),
        (large_int, 3 * large_int),
    ]
    keys = evaluate_expression(
        spark,
        lambda f: classification.fraction_sort_key(f.n, f.d),
        fractions,
        "struct<n: long, d: long>",
    )
    assert keys[2] == keys[3] < keys[0] < keys[1]
