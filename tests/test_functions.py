"""Tests for the shared column expressions."""

import csv
import random
from datetime import date
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import dates, delimited, numeric, text
from quayside.functions.columns import matching_condition_names
from tests.support import at


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_rounding_scales_first_and_breaks_ties_to_even(spark):
    rounded = evaluate(
        spark, "double", [0.125, 1.015, 0.545, 2.675, -0.001, None], numeric.rounded
    )
    assert list(map(str, rounded)) == ["0.12", "1.01", "0.55", "2.68", "0.0", "None"]


def test_rounding_matches_numpy_for_three_decimal_inputs(spark):
    rounded_df = spark.range(-20_000, 20_000, numPartitions=1).select(
        numeric.rounded(F.col("id") / 1000)
    )
    assert (
        rounded_df.toArrow()[0].to_pylist()
        == np.round(np.arange(-20_000, 20_000) / 1000, 2).tolist()
    )


def test_exact_sum_is_accurate_to_the_cent_regardless_of_partitioning(spark):
    rng = random.Random(0)
    cents = [rng.randrange(-(10**8), 10**11) for _ in range(5000)]
    amounts = spark.createDataFrame([(value / 100,) for value in cents], "x double")
    for num_partitions in (1, 7):
        total = (
            amounts.repartition(num_partitions)
            .agg(numeric.rounded(numeric.exact_sum("x")))
            .first()[0]
        )
        assert total == float(Decimal(sum(cents)) / 100)


def test_exact_sum_is_accurate_beyond_double_integer_precision(spark):
    rng = random.Random(0)
    values = [rng.randrange(10**14, 10**15) + 0.5 for _ in range(400)] + [0.07] * 400
    amounts = spark.createDataFrame([(value,) for value in values], "x double")
    for num_partitions in (1, 3, 7):
        total = (
            amounts.repartition(num_partitions).agg(numeric.exact_sum("x")).first()[0]
        )
        assert total == float(sum(map(Decimal, values))) > 2**53


def test_all_null_input_gives_zero_sums_and_null_mean(spark):
    aggregates = (numeric.exact_sum, numeric.total, numeric.exact_mean)
    results = evaluate(
        spark,
        "double",
        [None],
        lambda x: F.array(*[agg_fn(x) for agg_fn in aggregates]),
    )
    assert results == [[0.0, 0.0, None]]


def test_clamp_preserves_null(spark):
    clamped = evaluate(
        spark, "double", [-1.0, 0.5, 2.0, None], lambda x: numeric.clamp(x, 0.0, 1.0)
    )
    assert clamped == [0.0, 0.5, 1.0, None]


def test_log_bucket_is_monotonic(spark):
    values = [-np.inf, -1e300, -5.0, -1e-9, 0.0, 1e-9, 1.0, 1.01, 1e300, np.inf]
    buckets = evaluate(spark, "double", values, lambda x: numeric.log_bucket(x, 1024))
    assert buckets == sorted(buckets)


def test_parse_date_accepts_only_valid_year_month_day_strings(spark):
    assert evaluate(spark, "string", ["2025-3-7", "2024-02-29"], dates.parse_date) == [
        date(2025, 3, 7),
        date(2024, 2, 29),
    ]
    invalid = [
        "2025-02-30",
        "07/03/2025",
        "2025-03",
        "2025-03-07 10:00",
        " 2025-03-07",
        "2025-03-07\n",
    ]
    assert set(
        evaluate(spark, "string", [*invalid, "awaited", "", None], dates.parse_date)
    ) == {None}


def test_month_number_and_label_round_trip(spark):
    months = ["2024-12", "2025-01", "2025-13", "2025-1", None]
    month_numbers = evaluate(spark, "string", months, dates.month_number)
    assert month_numbers == [24299, 24300, None, None, None]
    assert evaluate(spark, "int", month_numbers[:2], dates.month_label) == months[:2]


def test_date_and_week_boundaries_use_utc(spark):
    timestamps = [at(-0.001), at(0), at(23.999), at(167.999)]
    assert [
        day.day for day in evaluate(spark, "timestamp", timestamps, dates.utc_date)
    ] == [9, 10, 10, 16]
    assert [
        day.day for day in evaluate(spark, "timestamp", timestamps, dates.utc_week)
    ] == [3, 10, 10, 10]


def test_whitespace_is_blank_but_not_empty(spark):
    values = [None, "", " ", "\t\u00a0\u3000", "L1"]
    assert evaluate(spark, "string", values, text.is_blank) == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert evaluate(spark, "string", values, text.non_empty) == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_id_number_preserves_non_leading_zeros(spark):
    ids = ["SH000120", " sh-0-1x20 ", "120", "SH000", "", "9" * 30]
    assert evaluate(spark, "string", ids, text.id_number) == [
        "120",
        "120",
        "120",
        None,
        None,
        "9" * 30,
    ]


def test_matching_condition_names_skips_false_and_null(spark):
    names = evaluate(
        spark,
        "int",
        [1, 5, None],
        lambda x: matching_condition_names({"odd": x % 2 == 1, "big": x > 3}),
    )
    assert names == [["odd"], ["odd", "big"], []]


def parse_lines(spark, lines):
    def parse_line(line):
        fields = delimited.split_fields(line)
        return F.when(
            delimited.has_balanced_quotes(line, fields),
            F.transform(fields, delimited.unquote),
        )

    return evaluate(spark, "string", lines, parse_line)


def strictly_parsed(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('",a \\é', min_size=1, max_size=9), min_size=100, max_size=100))
def test_line_parsing_matches_strict_csv_reader(spark, lines):
    assert parse_lines(spark, lines) == list(map(strictly_parsed, lines))


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'a "b", ' * 50_000
    assert parse_lines(spark, ['1,"' + long_field.replace('"', '""') + '",']) == [
        ["1", long_field, ""]
    ]


def test_is_decimal_number_accepts_only_decimal_literals(spark):
    valid = ["1", "-1.5", "+.5", "5.", "1e-3", "1E+3"]
    invalid = [
        "",
        ".",
        "12 t",
        "1.204,50",
        " 1",
        "1\n",
        "1d",
        "NaN",
        "Infinity",
        "0x1",
        "1e",
    ]
    results = evaluate(spark, "string", valid + invalid, delimited.is_decimal_number)
    assert results == [True] * len(valid) + [False] * len(invalid)
