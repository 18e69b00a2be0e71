"""Exact emissions reports: time series, rankings and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import distribution, rankings, rollups, series
from emberlake.model import SNAPSHOT
from emberlake.queries import inputs
from emberlake.sources.tables import read_table


def emissions_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's year-over-year change in emissions and its five-year moving average."""
    return series.growth(inputs.read_latest_silver(spark, data_dir))


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's cumulative emissions and its share of the global cumulative total."""
    return series.cumulative(inputs.read_latest_silver(spark, data_dir))


def peak_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's peak emissions year and the decline since that peak."""
    return series.find_peaks(inputs.read_latest_silver(spark, data_dir))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the missing years in each country's time series."""
    return series.interpolate_gaps(inputs.read_latest_silver(spark, data_dir))


def emissions_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's emissions."""
    return series.fit_trends(inputs.read_latest_silver(spark, data_dir))


def carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emissions per unit of GDP, and flag countries whose GDP grew over ten years while emissions fell."""
    return series.carbon_intensity(inputs.read_latest_silver(spark, data_dir))


def emissions_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's yearly change into population, affluence, energy intensity and fuel mix effects."""
    return series.decompose_change(inputs.read_latest_silver(spark, data_dir))


def top_emitters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top emitters with their name, share of emissions and previous year's rank."""
    return rankings.top_emitters_report(inputs.read_latest_silver(spark, data_dir))


def top_per_capita_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top per capita emitters with their rank by total emissions."""
    return rankings.top_per_capita(inputs.read_latest_silver(spark, data_dir))


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's streaks of consecutive years among the top ten emitters."""
    return rankings.top_rank_streaks(inputs.read_latest_silver(spark, data_dir))


def continent_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate emissions by continent and decade, with subtotals and a grand total."""
    return rollups.continent_decade_cube(inputs.silver(spark, data_dir))


def fuel_mix_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's yearly shares of emissions from coal, oil, gas and cement."""
    return rollups.fuel_mix(
        inputs.silver(spark, data_dir), by=[SNAPSHOT, "continent", "year"]
    )


def group_rollup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute world, continent and bloc totals from group membership, and return them with the published totals."""
    return rollups.group_totals(
        inputs.read_latest_silver(spark, data_dir),
        read_table(spark, data_dir, "group_members"),
    )


def emissions_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of per capita emissions across countries for each year."""
    return distribution.compute_gini(inputs.silver(spark, data_dir))
