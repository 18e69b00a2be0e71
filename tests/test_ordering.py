"""Test range-partitioned operators against brute force. One group and one tied score each cover a third of the rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberlake.analytics.distribution import compute_gini
from emberlake.operators import ordering
from emberlake.sources.scratch import materialize
from tests.builders import (
    FEBRUARY,
    JANUARY,
    get_executed_plan,
    shuffled_rows,
    create_df,
)
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id bigint, team string, score double"
EMISSIONS_SCHEMA = (
    "snapshot_date date, year bigint, iso_code string, population double, co2 double"
)


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    teams = ["hot"] * 20 + [None] * 10 + [f"team {number}" for number in range(30)]
    return [
        (
            i,
            rng.choice(teams),
            rng.choice([50.0, float(rng.randrange(99)), rng.randrange(-80, 800) / 8]),
        )
        for i in range(3000)
    ]


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the intermediate DataFrames that operators materialize, since the final plan no longer shows them."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    return materialized_dfs


def reference_ranks(rows):
    team_scores = {
        team: sorted({s for _, t, s in rows if t == team}, reverse=True)
        for team in {row[1] for row in rows}
    }
    return [
        (i, team, score, team_scores[team].index(score) + 1) for i, team, score in rows
    ]


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 13])
def test_surrogate_keys_are_consecutive_under_any_partitioning(
    spark, scores, partitions
):
    keyed_df = ordering.add_surrogate_key(
        create_df(spark, SCHEMA, scores).repartition(partitions), ["score", "id"], "key"
    )
    sorted_rows = sorted(scores, key=lambda row: (row[2], row[0]))
    assert [tuple(row) for row in keyed_df.collect()] == [
        (*row, key) for key, row in enumerate(sorted_rows, start=1)
    ]
    assert max_partition_fraction(keyed_df) < 0.25


def test_surrogate_keys_restart_per_snapshot(spark):
    rows = [(JANUARY, i) for i in range(700)] + [(FEBRUARY, i) for i in range(100)]
    df = create_df(spark, "snapshot_date date, id int", rows)
    keyed_df = ordering.add_surrogate_key(df, ["id"], "key", per_snapshot=True)
    assert_rows_equal(keyed_df, [(day, i, i + 1) for day, i in rows])


def test_dense_rank(spark, scores):
    assert_rows_equal(
        ordering.add_dense_rank(
            create_df(spark, SCHEMA, scores), ["team"], "score", ["id"]
        ),
        reference_ranks(scores),
    )


def test_dense_rank_splits_fully_tied_group_across_partitions(spark):
    tied_df = spark.range(4000, numPartitions=16).select(
        "id", F.lit(2025).alias("year"), F.lit(0.0).alias("score")
    )
    ranked_df = ordering.add_dense_rank(tied_df, ["year"], "score", ["id"])
    assert_rows_equal(ranked_df.groupBy("rank").count(), [(1, 4000)])
    assert max_partition_fraction(ranked_df) < 0.6


@pytest.mark.parametrize("n", [1, 10, 60])
def test_top_n_keeps_ties(spark, scores, n):
    df = create_df(spark, SCHEMA, [*scores, (-1, "unscored", None)]).repartition(5)
    expected = [row for row in reference_ranks(scores) if row[3] <= n]
    assert_rows_equal(ordering.top_n_per_group(df, ["team"], "score", n), expected)


@pytest.mark.parametrize(
    ("operator", "combine"),
    [(ordering.add_running_sum, sum), (ordering.add_running_max, max)],
)
def test_running_aggregates_skip_nulls(spark, scores, operator, combine):
    def combine_non_null(acc, score):
        non_null = [value for value in (acc, score) if value is not None]
        return combine(non_null) if non_null else None

    sparse_rows = [
        (i, team, score if 200 < i < 900 or i > 2800 else None)
        for i, team, score in scores
    ]
    expected = []
    for team in {row[1] for row in sparse_rows}:
        team_rows = [row for row in sparse_rows if row[1] == team]
        expected += [
            (*row, value)
            for row, value in zip(
                team_rows, accumulate((row[2] for row in team_rows), combine_non_null)
            )
        ]
    assert_rows_equal(
        operator(
            create_df(spark, SCHEMA, sparse_rows), ["team"], ["id"], "score", "so_far"
        ),
        expected,
    )


@pytest.mark.parametrize("merging", ["true", "false"])
def test_running_sum_shuffles_once_and_splits_large_group(spark, stored_steps, merging):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "2025 AS year", "1 AS one"
    )
    summed_df = ordering.add_running_sum(df, ["year"], ["id"], "one", "so_far")
    assert 60_000 <= sum(map(shuffled_rows, stored_steps)) < 63_000
    assert summed_df.filter("so_far = id + 1").count() == 60_000
    assert (
        max(size for _, size in stored_steps[-1].groupBy("_slice").count().collect())
        < 15_000
    )


@pytest.mark.parametrize("direction", [F.col, F.desc])
def test_running_sum_matches_window_function_on_edge_case_sort_keys(spark, direction):
    edge_values = [None, nan, -inf, -1.0, -0.0, 0.0, inf]
    df = create_df(
        spark,
        SCHEMA,
        [(i, [None, "", "é"][i % 3], edge_values[i % 7]) for i in range(300)] * 2,
    ).repartition(3)
    order_by = [direction("score"), "id"]
    window_sum = F.sum("id").over(
        Window.partitionBy("team")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = ordering.add_running_sum(df, ["team"], order_by, "id", "so_far")
    assert_rows_equal(
        summed_df.select("id", "so_far"),
        list(map(tuple, df.select("id", window_sum).collect())),
    )
    assert ordering.add_running_sum(
        materialize(df).filter("id < 0"), ["team"], order_by, "id", "so_far"
    ).isEmpty()


def test_gini_shuffles_only_required_columns_and_splits_ties_across_partitions(
    spark, stored_steps
):
    rows = [
        (JANUARY, 2020, str(code), 1.0, 1.0 if code < 3000 else 5.0)
        for code in range(4000)
    ]
    assert_rows_equal(
        compute_gini(create_df(spark, EMISSIONS_SCHEMA, rows)),
        [(JANUARY, 2020, 4000, 2.0, 0.375)],
    )
    exchange_input = re.search(
        r"\) Exchange\nInput.*", get_executed_plan(stored_steps[-1])
    )[0]
    assert re.findall(r"(\w+)#", exchange_input) == [
        "snapshot_date",
        "year",
        "co2",
        "population",
        "task",
        "_slice",
    ]
    assert max_partition_fraction(stored_steps[-1]) < 0.4


def test_gini_handles_edge_cases(spark):
    rows = [
        *[(JANUARY, 2020, "A", 1.0, 1.5)] * 2,
        (JANUARY, 2020, "", 1.0, 1.0),
        (JANUARY, 2020, "", nan, None),
        (JANUARY, 2020, None, 1.0, 9.0),
        (JANUARY, 2020, "B", 0.0, 9.0),
        (JANUARY, 2020, "C", 1.0, nan),
        (None, None, "A", 2.0, 0.0),
        (None, None, "B", 3.0, 0.0),
    ]
    assert_rows_equal(
        compute_gini(create_df(spark, EMISSIONS_SCHEMA, rows)),
        [(JANUARY, 2020, 2, 2.0, 0.25), (None, None, 2, 0.0, None)],
    )
    assert compute_gini(create_df(spark, EMISSIONS_SCHEMA, [])).isEmpty()


def test_ranking_handles_single_partition_input(spark, scores):
    df = create_df(spark, SCHEMA, scores).coalesce(1)
    expected = reference_ranks(scores)
    assert_rows_equal(ordering.add_dense_rank(df, ["team"], "score", ["id"]), expected)
    assert_rows_equal(
        ordering.top_n_per_group(df, ["team"], "score", 3),
        [row for row in expected if row[3] <= 3],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert ordering.add_surrogate_key(empty_df, ["id"], "key").isEmpty()
    assert ordering.add_dense_rank(empty_df, ["team"], "score", ["id"]).isEmpty()
    assert ordering.top_n_per_group(empty_df, ["team"], "score", 3).isEmpty()


@pytest.mark.parametrize("tasks", [1, 3])
def test_columns_colliding_with_helper_names_are_preserved(spark, tasks):
    df = spark.range(1, 7, numPartitions=tasks).selectExpr(
        "id", "id % 2 AS _slice", "10 * id AS _carry"
    )
    cases = [
        (
            ordering.add_dense_rank(df, ["_slice"], "_carry", ["id"]),
            {1: 3, 2: 3, 3: 2, 4: 2, 5: 1, 6: 1},
        ),
        (ordering.top_n_per_group(df, ["_slice"], "_carry", 1), {5: 1, 6: 1}),
        (
            ordering.add_running_sum(df, ["_slice"], ["_carry"], "id", "sum"),
            {1: 1, 2: 2, 3: 4, 4: 6, 5: 9, 6: 12},
        ),
    ]
    for actual_df, expected in cases:
        assert sorted(actual_df.collect()) == [
            (n, n % 2, 10 * n, value) for n, value in expected.items()
        ]
