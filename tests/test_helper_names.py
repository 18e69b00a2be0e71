"""Tests for name collisions with internal helper columns, possible because Silver keeps every source column."""

from __future__ import annotations

import operator

import pytest
from pyspark.sql import functions as F

from emberlake.analytics import audits
from emberlake.operators import history
from emberlake.streaming.job import deduplicate_stream
from tests.builders import FEBRUARY, JANUARY, create_df
from tests.comparison import assert_rows_equal


@pytest.fixture
def calendar(spark):
    dates = [(JANUARY, None, FEBRUARY), (FEBRUARY, JANUARY, None)]
    return create_df(
        spark, "snapshot_date date, previous_date date, next_date date", dates
    )


def test_grain_check_distinguishes_rows_by_colliding_column(spark):
    schema = "snapshot_date date, country string, year bigint, population double, co2 double, _copies string"
    silver_df = create_df(
        spark, schema, [(JANUARY, "Aland", 2020, 5.0, 2.0, source) for source in "aab"]
    )
    assert_rows_equal(
        audits.find_grain_duplicates(silver_df),
        [(JANUARY, "Aland", 2020, 3, 2, 2.0, False)],
    )


def test_snapshot_pairing_supports_colliding_key_names(spark, calendar):
    schema = "snapshot_date date, _old string, _vanishes string, co2 double"
    df = create_df(spark, schema, [(JANUARY, "a", "b", 1.0), (FEBRUARY, "a", "b", 2.0)])
    pairs_df = history.pair_consecutive_snapshots(
        df, calendar, ["_old", "_vanishes"], ["co2"]
    )
    assert_rows_equal(
        pairs_df.select("_old", "_vanishes", F.expr("new.co2 - old.co2")),
        [("a", "b", 1.0)],
    )


def test_scd2_versions_preserve_colliding_columns(spark, calendar):
    df = create_df(
        spark,
        "snapshot_date date, _opens string, _closes int",
        [(JANUARY, "a", 1), (FEBRUARY, "a", 2)],
    )
    versions_df = history.build_scd2_versions(
        df, calendar, ["_opens"], F.col("_closes"), operator.ne
    )
    assert_rows_equal(
        versions_df, [(JANUARY, "a", 1, FEBRUARY), (FEBRUARY, "a", 2, None)]
    )


def test_deduplicate_stream_preserves_colliding_columns(spark):
    df = create_df(
        spark, "_batch_time int, _is_new string", [(1, "no"), (1, "no"), (2, "no")]
    )
    assert_rows_equal(deduplicate_stream(df), [(1, "no"), (2, "no")])
