"""Tests that validate sketches against exact results and models against held-out data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberlake.analytics import distribution, sketches
from emberlake.analytics.forecast import GrowthModel, forecast
from emberlake.analytics.imputation import impute_co2
from emberlake.analytics.peers import fuel_mix_clusters
from emberlake.analytics.rollups import FUEL_SHARES
from emberlake.queries import estimates, inputs
from emberlake.queries.inputs_sql import LATEST, LATEST_TOTALS
from tests.builders import JANUARY, create_df
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def coded_rows(data_dir):
    return pd.read_parquet(f"{data_dir}/emissions_panel.parquet").dropna(
        subset="iso_code"
    )


def load_populated_rows(data_dir):
    groups = coded_rows(data_dir).groupby(["snapshot_date", "year", "iso_code"])
    totals_pdf = pd.DataFrame(
        {"co2": groups.co2.sum(min_count=1), "population": groups.population.mean()}
    )
    return totals_pdf[totals_pdf.population > 0]


def median_relative_error(estimate, actual):
    return (abs(estimate - actual) / actual)[actual > 0].median()


def generate_emissions_df(spark, num_rows, code_expr):
    return spark.range(num_rows).select(
        F.lit(JANUARY).alias("snapshot_date"),
        (2018 + F.col("id") % 3).alias("year"),
        code_expr.cast("string").alias("iso_code"),
        F.lit(1.0).alias("co2"),
    )


def test_approx_distinct_counts_are_within_tolerance_at_each_rollup_level(
    spark, data_dir
):
    emissions_pdf = coded_rows(data_dir).dropna(subset="co2")
    exact_counts = {}
    for level, period in {
        "year": emissions_pdf.year,
        "decade": emissions_pdf.year // 10 * 10,
        "all": emissions_pdf.year * 0,
    }.items():
        for (snapshot_date, period_start), codes in emissions_pdf.groupby(
            ["snapshot_date", period]
        ).iso_code:
            exact_counts[snapshot_date, level, period_start or None] = (
                len(codes),
                codes.nunique(),
            )
    actual = estimates.approx_country_count(spark, data_dir).collect()
    assert len(actual) == len(exact_counts)
    for snapshot_date, level, period, row_count, estimate in actual:
        exact_row_count, exact_code_count = exact_counts[snapshot_date, level, period]
        assert (
            row_count == exact_row_count
            and abs(estimate - exact_code_count) <= 0.05 * exact_code_count
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    emissions_df = generate_emissions_df(spark, 300_000, F.col("id"))
    baseline_df, with_duplicates_df = (
        sketches.estimate_code_counts(sketches.yearly_code_sketches(input_df)).drop(
            "row_count"
        )
        for input_df in (
            emissions_df.coalesce(1),
            emissions_df.union(emissions_df).repartition(5),
        )
    )
    assert_rows_equal(with_duplicates_df, [tuple(row) for row in baseline_df.collect()])
    assert baseline_df.where("level = 'all'").first().code_estimate == pytest.approx(
        300_000, rel=0.03
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    totals_pdf = load_populated_rows(data_dir)
    rates = {
        key: sorted(group)
        for key, group in (totals_pdf.co2.fillna(0) / totals_pdf.population).groupby(
            level=[0, 1]
        )
    }
    actual = estimates.approx_per_capita_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len(rates)
    for snapshot_date, year, percentile, count, value in actual:
        sorted_rates = rates[snapshot_date, year]
        min_rank = max(count * (percentile - 1) // 100, 1)
        max_rank = math.ceil(count * (percentile + 1) / 100)
        assert count == len(sorted_rates)
        assert (
            sorted_rates[min_rank - 1] * (1 - 1e-12)
            <= value
            <= sorted_rates[max_rank - 1] * (1 + 1e-12)
        )


def test_heavy_hitters_match_exact_counts_within_tolerance(spark, data_dir):
    counts = coded_rows(data_dir).groupby(["snapshot_date", "iso_code"]).size()
    shares = counts / counts.groupby(level=0).transform("sum")
    heavy_hitters = {
        (row.snapshot_date, row.iso_code): row
        for row in estimates.approx_heavy_codes(spark, data_dir).collect()
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= set(heavy_hitters)
        <= set(shares[shares >= 0.005].index)
    )
    for key, row in heavy_hitters.items():
        assert row.coded_rows == counts[key[0]].sum()
        assert abs(row.row_estimate - counts[key]) <= 0.005 * row.coded_rows


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    code_expr = (
        F.when(bucket < 333, -1)
        .when(bucket < 343, -2)
        .when(bucket < 347, -3)
        .otherwise(F.col("id"))
    )
    heavy_hitters = {
        row.iso_code: row.row_estimate
        for row in sketches.find_frequent_codes(
            generate_emissions_df(spark, 400_000, code_expr)
        ).collect()
    }
    assert heavy_hitters == {
        "-1": pytest.approx(133_200, abs=400),
        "-2": pytest.approx(4000, abs=400),
    }


def test_gini_matches_pairwise_formula(spark, awkward_dir):
    expected = []
    for (snapshot_date, year), group in (
        load_populated_rows(awkward_dir).dropna().groupby(level=[0, 1])
    ):
        co2 = group.co2.to_numpy()
        population = group.population.to_numpy()
        pairwise_sum = (
            np.outer(population, population)
            * abs(np.subtract.outer(co2 / population, co2 / population))
        ).sum()
        expected.append(
            (
                snapshot_date,
                int(year),
                (
                    float(pairwise_sum / (2 * population.sum() * co2.sum()))
                    if co2.any()
                    else None
                ),
            )
        )
    gini_df = distribution.compute_gini(inputs.silver(spark, awkward_dir))
    assert_rows_equal(gini_df.select("snapshot_date", "year", "gini"), expected)


def test_forecasts_cover_every_code_with_enough_history(spark, data_dir):
    forecast_df = estimates.emissions_forecast(spark, data_dir)
    expected_sql = f"""
        WITH {LATEST_TOTALS}, cutoff AS (SELECT max(year) - 3 FROM totals),
        wanted AS (
            SELECT iso_code, (FROM cutoff) + unnest([1, 2, 3, 4, 5]) AS year,
                   arg_max(total_co2, totals.year) AS baseline_co2
            FROM totals WHERE totals.year <= (FROM cutoff) GROUP BY iso_code HAVING count(*) >= 5
        )
        SELECT wanted.*, total_co2 AS actual_co2 FROM wanted LEFT JOIN totals USING (iso_code, year)
    """
    assert_matches_sql(forecast_df.drop("forecast_co2"), expected_sql, data_dir)
    assert all(0 <= row.forecast_co2 < math.inf for row in forecast_df.collect())


def test_forecasts_outperform_last_value_baseline(spark, sample_dir):
    forecast_pdf = estimates.emissions_forecast(spark, sample_dir).toPandas()
    assert median_relative_error(
        forecast_pdf.forecast_co2, forecast_pdf.actual_co2
    ) < 0.8 * median_relative_error(forecast_pdf.baseline_co2, forecast_pdf.actual_co2)


def test_forecasts_ignore_outliers_and_held_out_years(spark):
    trend = {year: 100 * 1.05 ** (year - 2000) for year in range(2000, 2021)}
    training_rows = [
        ("UP", year, co2 * (10 if year in (2008, 2015) else 1))
        for year, co2 in trend.items()
        if year <= 2015
    ]
    rows = [
        *training_rows,
        ("UP", 2018, 1e9),
        *(("NIL", year, 0.0) for year in range(1900, 1905)),
    ]
    forecast_df = forecast(
        create_df(spark, "iso_code string, year bigint, co2 double", rows)
    )
    expected = [
        (code, year, trend[year] * (code == "UP"))
        for code in ("UP", "NIL")
        for year in range(2016, 2021)
    ]
    assert_rows_equal(forecast_df.select("iso_code", "year", "forecast_co2"), expected)


def test_imputation_covers_all_missing_and_held_out_totals(spark, data_dir):
    imputed_df = estimates.co2_imputation(spark, data_dir)
    expected_sql = f"""
        WITH {LATEST}
        SELECT iso_code, year, CASE WHEN sum(co2) IS NULL THEN 'missing' ELSE 'test' END AS role, sum(co2) AS actual_co2
        FROM latest WHERE iso_code IS NOT NULL GROUP BY iso_code, year HAVING actual_co2 IS NULL OR year % 5 = 0
    """
    assert_matches_sql(imputed_df.drop("estimated_co2"), expected_sql, data_dir)
    assert all(0 <= row.estimated_co2 < math.inf for row in imputed_df.collect())


def test_imputation_outperforms_median_baseline_without_data_leakage(spark, sample_dir):
    snapshot_df = inputs.read_latest_silver(spark, sample_dir)
    imputed_df = impute_co2(snapshot_df)
    training_pdf = snapshot_df.where("year % 5 != 0").toPandas()
    training_median = (
        training_pdf.groupby(["iso_code", "year"]).co2.sum(min_count=1).median()
    )
    test_pdf = imputed_df.toPandas()
    assert median_relative_error(
        test_pdf.estimated_co2, test_pdf.actual_co2
    ) < 0.4 * median_relative_error(training_median, test_pdf.actual_co2)

    perturbed_df = impute_co2(
        snapshot_df.withColumn("co2", F.expr("IF(year % 5 = 0, co2 * 7, co2)"))
    )
    assert_rows_equal(
        perturbed_df.drop("actual_co2"),
        [tuple(row) for row in imputed_df.drop("actual_co2").collect()],
    )


def test_imputation_without_training_data(spark):
    schema = "iso_code string, year bigint, population double, gdp double, energy_use double, co2 double"
    snapshot_df = create_df(spark, schema, [("ALA", 2021, 5.0, None, -1.0, None)])
    assert_rows_equal(impute_co2(snapshot_df), [("ALA", 2021, "missing", None, 0.0)])


def test_clustering_converges_with_low_within_cluster_variance(spark, sample_dir):
    clusters_pdf = estimates.fuel_mix_clusters(spark, sample_dir).toPandas()
    shares = clusters_pdf[FUEL_SHARES].to_numpy()
    centroids = clusters_pdf.groupby("cluster")[FUEL_SHARES].mean()
    squared_distances = ((shares[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and np.allclose(
        shares.sum(axis=1), 1
    )
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.25 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_few_or_no_valid_fuel_mixes(spark):
    schema = "iso_code string, coal_co2 double, oil_co2 double, gas_co2 double, cement_co2 double"
    invalid_rows = [("NIL", 0.0, None, math.nan, 0.0), (None, 1.0, 1.0, 1.0, 1.0)]
    rows = [
        ("A", 1.0, 3.0, None, None),
        ("B", 2.0, 6.0, 0.0, math.nan),
        ("C", 0.0, 0.0, 5.0, 0.0),
        *invalid_rows,
    ]
    clusters = {
        row.iso_code: row.cluster
        for row in fuel_mix_clusters(create_df(spark, schema, rows)).collect()
    }
    assert (
        set(clusters) == {"A", "B", "C"}
        and clusters["A"] == clusters["B"] != clusters["C"]
    )
    assert fuel_mix_clusters(create_df(spark, schema, invalid_rows)).isEmpty()


def test_growth_half_life_controls_weight_of_older_totals(spark):
    rows = [("ALA", 1980 + step, 1.1 ** min(step, 28)) for step in range(42)]
    snapshot_df = create_df(spark, "iso_code string, year bigint, co2 double", rows)

    def get_annual_growth_factor(model):
        first, second = (
            forecast(snapshot_df, held_out_years=0, horizon=2, model=model)
            .orderBy("year")
            .collect()
        )
        return second.forecast_co2 / first.forecast_co2

    assert get_annual_growth_factor(GrowthModel()) == pytest.approx(1.0)
    assert get_annual_growth_factor(
        GrowthModel(growth_half_life=1000.0)
    ) == pytest.approx(1.1)


def test_imputation_fits_small_training_set_and_includes_zero_targets(spark):
    def fit_and_predict(*training_samples):
        rows = [
            ("ALA", 2001 + 5 * step, None, None, *sample)
            for step, sample in enumerate(training_samples)
        ]
        schema = "iso_code string, year bigint, population double, gdp double, energy_use double, co2 double"
        return (
            impute_co2(
                create_df(
                    spark, schema, [*rows, ("BOR", 2006, None, None, 500.0, None)]
                )
            )
            .first()
            .estimated_co2
        )

    proportional_samples = [
        (100.0, 200.0),
        (10_000.0, 20_000.0),
        (1000.0, 2000.0),
        (200.0, 400.0),
    ]
    assert fit_and_predict(*proportional_samples) == pytest.approx(1000, rel=0.02)
    assert fit_and_predict(*proportional_samples, (500.0, 0.0)) < 900
