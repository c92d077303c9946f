"""Tests for column expressions: parsing, map projection, binning and CSV splitting."""

import csv
import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tremora.functions import binning, csv_lines, geo, parsing
from tremora.sources.tables import create_small_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_parse_number_is_lenient_and_returns_null_for_invalid_input(spark):
    expected = {
        " 6.0 ": 6.0,
        "1e1": 10.0,
        "1d": 1.0,
        "-.5": -0.5,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(
        [None, "", "6,0", "n/a", "12 km", "M4.2", "0x1p3", "0X1P3"]
    )
    assert evaluate(spark, parsing.parse_number("value"), expected) == list(
        expected.values()
    )


def test_parse_finite_number_excludes_nan_and_infinity(spark):
    inputs = ["NaN", "inf", "-Infinity", "1e999", "x", "1e308", "0"]
    assert evaluate(spark, parsing.parse_finite_number("value"), inputs) == [
        None
    ] * 5 + [1e308, 0.0]


@pytest.mark.parametrize(
    ("pattern", "layout"),
    [
        ("dd/MM/yyyy", "{2:02}/{1:02}/{0:04}"),
        ("MM/dd/yyyy", "{1:02}/{2:02}/{0:04}"),
        ("yyyy.MM.dd", "{0:04}.{1:02}.{2:02}"),
    ],
)
def test_date_parsing_matches_gregorian_calendar(spark, pattern, layout):
    def to_date_or_none(parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    date_parts = list(
        product([0, 1, 4, 1582, 1900, 1996, 2000, 2023], range(14), range(33))
    )
    date_col = F.when(
        parsing.is_valid_date("value", pattern), parsing.parse_date("value", pattern)
    )
    inputs = [layout.format(*parts) for parts in date_parts]
    assert evaluate(spark, date_col, inputs) == list(map(to_date_or_none, date_parts))


def test_date_validation_requires_exact_format(spark):
    inputs = [
        "2/1/1965",
        " 02/01/1965",
        "02/01/1965\n",
        "02/01/65",
        "02-01-1965",
        "٠٢/01/1965",
        "",
    ]
    assert not any(evaluate(spark, parsing.is_valid_date("value"), inputs))


@pytest.mark.parametrize("pattern", ["d/M/yyyy", "dd/MM", "dd/MM/yyyy HH"])
def test_unsupported_date_pattern_raises(spark, pattern):
    with pytest.raises(ValueError, match="date pattern"):
        parsing.is_valid_date("value", pattern)


def test_parse_iso_timestamp_requires_exact_format(spark):
    expected = {"1970-01-01T00:00:01.250Z": 1250, "1969-12-31T23:59:59.999Z": -1}
    expected |= dict.fromkeys(
        [
            "1970-01-01T00:00:01Z",
            "1970-02-30T00:00:00.000Z",
            "1970-01-01T24:00:00.000Z",
            None,
        ]
    )
    millis = F.unix_millis(parsing.parse_iso_timestamp("value"))
    assert evaluate(spark, millis, expected) == list(expected.values())


@pytest.mark.parametrize(
    ("latitude", "longitude", "expected"),
    [
        (19.246, 145.616, (16209898.971353326, 2183919.947810074, 38116.59368926859)),
        (10, 0, (0, 1118889.9748579597, 0)),
        (0, 180, (20037508.342789244, 0, 0)),
        (-90, 0, (0, None, None)),
        (95, 0, (0, None, None)),
    ],
)
def test_mercator_projection(spark, latitude, longitude, expected):
    point_df = create_small_dataframe(
        spark, [(latitude, longitude)], "latitude double, longitude double"
    )
    projected = point_df.select(
        geo.mercator_x(), geo.mercator_y(), geo.legacy_mercator_y()
    ).first()
    np.testing.assert_allclose(
        np.array(projected, float), np.array(expected, float), rtol=1e-12
    )


@pytest.mark.parametrize(
    "values",
    [
        np.arange(21.0),
        np.arange(-30, 7101) / 10,
        np.random.default_rng(0).normal(size=500),
        np.full(3, 5.0),
        np.zeros(3),
    ],
    ids=["on the edges", "tenths", "random", "constant", "zero"],
)
def test_equal_width_bins_match_pandas_cut(spark, values):
    pdf = pd.DataFrame({"value": values, "low": values.min(), "high": values.max()})
    binned_df = spark.createDataFrame(pdf).select(
        binning.equal_width_bin("value", "low", "high", 20)
    )
    assert [row[0] for row in binned_df.collect()] == list(
        pd.cut(values, 20, labels=False)
    )


def test_splitting_well_quoted_lines_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a,"', repeat=length)
    ]
    parsed_df = (
        create_small_dataframe(spark, [(line,) for line in lines], "line string")
        .withColumn("fields", csv_lines.split_raw_fields("line"))
        .where(csv_lines.is_well_quoted("line", "fields"))
        .select("line", F.transform("fields", csv_lines.unquoted))
    )
    fields_by_line = dict(parsed_df.collect())
    assert {'"a,",a', '""""', ",,", '"",""'} <= fields_by_line.keys()
    assert not {'"', 'a"a', '"a"a', '"""', 'a,"a'} & fields_by_line.keys()
    for line, fields in fields_by_line.items():
        assert fields == [
            field or None for field in next(csv.reader([line], strict=True))
        ]
