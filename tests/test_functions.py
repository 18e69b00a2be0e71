"""Tests for cell parsing, column name normalization, numeric helpers and path parsing."""

from __future__ import annotations

import random
import sys
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions import cells, names, numeric, paths
from tests.builders import create_df


def evaluate(spark, column_fn, values, dtype="string"):
    df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_missing_value_tokens_require_exact_match(spark):
    near_matches = ["na", " NA", "NA ", "none", "Null", " "]
    assert evaluate(spark, cells.text, cells.MISSING_TOKENS) == [None] * 19
    assert evaluate(spark, cells.text, near_matches) == near_matches


def test_number_parsing(spark):
    valid_cases = {
        "2021.0": 2021,
        "02021": 2021,
        "+3": 3,
        ".5": 0.5,
        "12.": 12,
        "2.02e3": 2020,
        "  -1E-1 ": -0.1,
    }
    invalid_inputs = ["2020d", "7f", "2,020", "0x7E4", "0x1p3", "Infinity", "NaN"]
    invalid_inputs += [".", "1e", "1 2", "5\n", "\t5", "٣", "", None]
    assert evaluate(spark, cells.number, valid_cases) == list(valid_cases.values())
    assert evaluate(spark, cells.number, invalid_inputs) == [None] * len(invalid_inputs)


def test_type_inference(spark):
    cases = [
        (["1", " +2 ", "-003"], "bigint"),
        (
            ["9223372036854775807", "-9223372036854775808", "0000000000000000000001"],
            "bigint",
        ),
        (["9223372036854775808"], "double"),
        (["1", "NA"], "double"),
        (["1", None], "double"),
        (["1", "2."], "double"),
        (["", "null"], "double"),
        (["True", "false", ""], "boolean"),
        (["True", "1"], "string"),
        (["yes"], "string"),
        (["1", "2", "3x"], "string"),
        (["2025-01-01"], "string"),
    ]
    df = create_df(
        spark,
        "id int, cell string",
        [(i, cell) for i, (values, _) in enumerate(cases) for cell in values],
    )
    inferred_type = cells.narrowest_type(F.bit_or(cells.kind(F.col("cell"))))
    actual = df.groupBy("id").agg(inferred_type).orderBy("id").collect()
    assert [row[1] for row in actual] == [expected for _, expected in cases]


def test_column_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        " Country ": "country",
        "A  B": "a__b",
        "GDP-PPP": "gdp-ppp",
        "A.b": "a.b",
    }
    expected["RÉVISION\tX"] = "révision\tx"
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    headers = [
        *expected,
        "İ ΟΔΟΣ",
        "​X",
        *(f"{space}X Y{space}" for space in whitespace),
    ]
    assert [names.normalize_name(header) for header in expected] == list(
        expected.values()
    )
    assert evaluate(spark, names.normalized_name, headers) == [
        names.normalize_name(header) for header in headers
    ]


def test_rounding_is_half_even_on_binary_value(spark):
    values = [0.125, 1.015, 0.545, 46.625, None]
    rounded = evaluate(
        spark, lambda value: numeric.round_scaled(value, 2), values, "double"
    )
    assert rounded == [0.12, 1.01, 0.55, 46.62, None]


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounding_matches_numpy(spark, places):
    rng = random.Random(places)
    values = [
        rng.randrange(-(10**7), 10**7) * 5 / 10 ** (places + 1) for _ in range(2000)
    ]
    rounded = evaluate(
        spark, lambda value: numeric.round_scaled(value, places), values, "double"
    )
    assert rounded == np.round(values, places).tolist()


def test_array_median(spark):
    arrays = [[], [3.0], [4.0, 1.0], [9.0, 1.0, 2.0]]
    assert evaluate(spark, numeric.array_median, arrays, "array<double>") == [
        None,
        3.0,
        2.5,
        2.0,
    ]


def test_estimates_are_clamped_to_finite_non_negative_values(spark):
    estimates = [None, float("nan"), -1.0, 2.5, float("inf")]
    assert evaluate(spark, numeric.finite_amount, estimates, "double") == [
        0,
        0,
        0,
        2.5,
        sys.float_info.max,
    ]


def test_snapshot_label_and_date_parsing(spark):
    path = "snapshot_date=first/snapshot_date=a/x_snapshot_date=b/snapshot_date=a/snapshot_date="
    labels = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-3",
        "2025-01-01\n",
        "0000-01-01",
        "latest",
    ]
    assert evaluate(spark, paths.snapshot_labels, [path]) == [["a", ""]]
    assert evaluate(spark, paths.label_date, labels) == [date(2024, 2, 29), *[None] * 5]
