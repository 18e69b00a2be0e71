"""Sketches and models. Results are approximate, so tests check them against error bounds instead of reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import distribution, peers, sketches
from emberlake.analytics.forecast import forecast
from emberlake.analytics.imputation import impute_co2
from emberlake.queries import inputs
from emberlake.sources.dates import list_table_dates
from emberlake.sources.lake import Lake

CODE_SKETCHES = "yearly_code_sketches"


def approx_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per snapshot and year, and use them to estimate the distinct country count for any period."""
    gold = Lake.fresh(spark).gold
    silver_df = inputs.silver(spark, data_dir)
    with gold.release(list_table_dates(silver_df)) as release:
        release.write(CODE_SKETCHES, sketches.yearly_code_sketches(silver_df))
    return sketches.estimate_code_counts(gold.history(CODE_SKETCHES))


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-capita emissions across countries for each year."""
    return distribution.per_capita_quantiles(inputs.silver(spark, data_dir))


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: ISO codes that account for roughly 1% or more of a snapshot's rows."""
    return sketches.find_frequent_codes(inputs.silver(spark, data_dir))


def emissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five years of emissions per country. The first three can be backtested against known totals."""
    return forecast(inputs.read_latest_silver(spark, data_dir))


def co2_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing totals, along with a holdout set for evaluation."""
    return impute_co2(inputs.read_latest_silver(spark, data_dir))


def fuel_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five peer groups by fuel mix."""
    return peers.fuel_mix_clusters(inputs.read_latest_silver(spark, data_dir))
