"""Gold tables that span snapshots: a dimension with stable keys, and SCD Type 2 histories of names and totals."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.numeric import differs, measure
from emberlake.model import REVISION_TOLERANCE, SNAPSHOT
from emberlake.operators.cleaning import with_optional_text
from emberlake.operators.grouping import split_hot_keys
from emberlake.operators.history import snapshot_calendar, build_scd2_versions
from emberlake.operators.ordering import add_surrogate_key
from emberlake.sources.dates import get_latest_date, filter_snapshot, list_table_dates
from emberlake.sources.lake import Lake
from emberlake.sources.parquet import create_empty_df
from emberlake.sources.scratch import materialize

STABLE_DIMENSION = "dim_country_stable"
COUNTRY_HISTORY = "dim_country_history"
VALUE_HISTORY = "emissions_value_history"

_STABLE_DIMENSION_SCHEMA = (
    "country_sk bigint, country_id string, country string, continent string, "
    "first_seen date, last_seen date, is_active boolean"
)


def update_stable_dimension(lake: Lake, silver_df: DataFrame) -> None:
    """Upsert Silver snapshots, oldest first, into a dimension with one row per ISO code and stable surrogate keys.

    The state after each snapshot is stored under its date. Snapshots older than the last stored one are skipped, and
    re-merging the last one is idempotent.
    """
    last_merged_date = max(lake.gold.dates(STABLE_DIMENSION), default=None)
    if last_merged_date is None:
        dim_df = create_empty_df(lake.spark, _STABLE_DIMENSION_SCHEMA)
    else:
        dim_df = lake.gold.read(STABLE_DIMENSION, last_merged_date)
        silver_df = silver_df.filter(F.col(SNAPSHOT) >= F.lit(last_merged_date))
    countries_df = materialize(get_country_attributes(silver_df))
    for day in list_table_dates(silver_df):
        lake.gold.write(
            STABLE_DIMENSION,
            _upsert_dimension(
                dim_df.drop(SNAPSHOT), filter_snapshot(countries_df, day), day
            ),
            day,
        )
        dim_df = lake.gold.read(STABLE_DIMENSION, day)


def publish_country_history(lake: Lake, silver_df: DataFrame) -> None:
    """Publish the SCD Type 2 history of each ISO code's name and continent, with validity dates."""
    versions_df = build_scd2_versions(
        get_country_attributes(silver_df),
        snapshot_calendar(silver_df),
        keys=["country_id"],
        value=F.struct("country", "continent"),
        changed=lambda left, right: ~left.eqNullSafe(right),
    )
    version = (
        F.row_number()
        .over(Window.partitionBy("country_id").orderBy("valid_from"))
        .cast("bigint")
    )
    history_df = versions_df.select(
        "country_id",
        version.alias("version"),
        "country",
        "continent",
        "valid_from",
        "valid_to",
    )
    lake.gold.write(COUNTRY_HISTORY, history_df, get_latest_date(silver_df))


def publish_value_history(lake: Lake, silver_df: DataFrame) -> None:
    """Publish the SCD Type 2 history of each country-year total: one row per revision, with validity dates."""
    countries_df = silver_df.filter(F.col("iso_code").isNotNull())
    revisions_df = build_scd2_versions(
        _totals_in_date_order(countries_df),
        snapshot_calendar(silver_df),
        keys=["iso_code", "year"],
        value=F.col("total_co2"),
        changed=partial(differs, tolerance=REVISION_TOLERANCE),
    )
    history_df = revisions_df.select(
        "iso_code", "year", "valid_from", "valid_to", "total_co2"
    )
    lake.gold.write(VALUE_HISTORY, history_df, get_latest_date(silver_df))


def get_country_attributes(silver_df: DataFrame) -> DataFrame:
    """Return the name and continent from the latest year for each snapshot and ``country_id``.

    Ties are broken by name, then continent (nulls last), in ascending order.
    """
    candidates_df = (
        with_optional_text(silver_df, "continent")
        .filter(F.col("iso_code").isNotNull())
        .groupBy(
            SNAPSHOT, F.col("iso_code").alias("country_id"), "country", "continent"
        )
        .agg(F.max("year").alias("year"))
    )
    sort_key = F.struct(
        -F.col("year"), "country", F.col("continent").isNull(), "continent"
    )
    latest_df = candidates_df.groupBy(SNAPSHOT, "country_id").agg(
        F.min(sort_key).alias("chosen")
    )
    return latest_df.select(
        SNAPSHOT, "country_id", "chosen.country", "chosen.continent"
    )


def _totals_in_date_order(countries_df: DataFrame) -> DataFrame:
    """Return ``total_co2`` per ISO code, year and snapshot, already partitioned and sorted for snapshot comparison."""
    grain = ["iso_code", "year", SNAPSHOT]
    cold_df, hot_df = split_hot_keys(
        countries_df.select(*grain, measure("co2").alias("co2")), ["iso_code"], grain
    )
    preaggregated_df = hot_df.groupBy(*grain).agg(F.sum("co2").alias("co2"))
    partitioned_df = cold_df.unionByName(preaggregated_df).repartition(
        "iso_code", "year"
    )
    # A window shares the comparison's sort, whereas an aggregation would also hold hash tables of all rows.
    grain_window = Window.partitionBy(*grain).orderBy(SNAPSHOT)
    totals_df = partitioned_df.withColumns(
        {
            "total_co2": F.sum("co2").over(grain_window),
            "place": F.row_number().over(grain_window),
        }
    )
    return totals_df.filter(F.col("place") == 1).select(*grain, "total_co2")


def _upsert_dimension(dim_df: DataFrame, source_df: DataFrame, day: date) -> DataFrame:
    active_df = source_df.drop(SNAPSHOT).withColumns(
        {"last_seen": F.lit(day), "is_active": F.lit(True)}
    )
    updated_df = active_df.join(
        dim_df.select("country_id", "country_sk", "first_seen"), "country_id"
    )
    inactive_df = dim_df.join(source_df, "country_id", "left_anti").withColumn(
        "is_active", F.lit(False)
    )
    new_df = add_surrogate_key(
        active_df.join(dim_df, "country_id", "left_anti"), ["country_id"], "country_sk"
    )
    inserted_df = new_df.withColumns(
        {"country_sk": F.col("country_sk") + dim_df.count(), "first_seen": F.lit(day)}
    )
    return (
        updated_df.unionByName(inactive_df)
        .unionByName(inserted_df)
        .select(*dim_df.columns)
    )
