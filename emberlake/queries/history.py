"""Queries that track changes to values, names and keys across Silver snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import identity, revisions
from emberlake.model import SNAPSHOT
from emberlake.plans import slowly_changing
from emberlake.queries import inputs
from emberlake.sources.lake import Lake


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-years added, removed or revised in each snapshot."""
    return revisions.diff_snapshots(inputs.silver(spark, data_dir))


def surrogate_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each snapshot's surrogate keys to those of the next snapshot."""
    return revisions.detect_key_drift(inputs.silver(spark, data_dir))


def dim_country_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into one dimension with stable surrogate keys."""
    lake = Lake.fresh(spark)
    slowly_changing.update_stable_dimension(lake, inputs.silver(spark, data_dir))
    return lake.gold.read(slowly_changing.STABLE_DIMENSION).drop(SNAPSHOT)


def dim_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each ISO code's name and continent, with validity dates."""
    lake = Lake.fresh(spark)
    slowly_changing.publish_country_history(lake, inputs.silver(spark, data_dir))
    return lake.gold.read(slowly_changing.COUNTRY_HISTORY).drop(SNAPSHOT)


def emissions_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each country-year total, with validity dates."""
    lake = Lake.fresh(spark)
    slowly_changing.publish_value_history(lake, inputs.silver(spark, data_dir))
    return lake.gold.read(slowly_changing.VALUE_HISTORY).drop(SNAPSHOT)


def country_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISO codes that refer to the same country across name and code changes."""
    return identity.resolve_identities(inputs.silver(spark, data_dir))
