"""Audits for Silver data quality issues that the quality gate does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import audits, identity, series
from emberlake.queries import inputs


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years with more than one row."""
    return audits.find_grain_duplicates(inputs.silver(spark, data_dir))


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISO codes with multiple names or continents, and measure the resulting fact table fan-out."""
    return audits.code_conflicts(inputs.silver(spark, data_dir))


def world_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published world total against the sum of country totals."""
    return audits.reconcile_world_total(inputs.silver(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, range, spread and coverage of every measure."""
    return audits.profile_measures(inputs.silver(spark, data_dir))


def missing_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose missing ISO codes by matching on country name."""
    return identity.propose_codes(inputs.silver(spark, data_dir))


def emission_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that are outliers relative to neighbouring years."""
    return series.detect_spikes(inputs.read_latest_silver(spark, data_dir))
