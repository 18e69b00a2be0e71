"""Emissions aggregates by country group and year range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import decade, measure, safe_divide, total
from emberlake.model import (
    DIM_COUNTRY,
    EMISSIONS_BY_SNAPSHOT,
    FACT_EMISSIONS,
    FUELS,
    SNAPSHOT,
)
from emberlake.operators.graph import find_cycle_representatives, transitive_closure
from emberlake.operators.joins import join_null_safe, join_skewed
from emberlake.operators.star import join_dimension_attributes
from emberlake.sources.scratch import stage
from emberlake.sources.snapshots import SnapshotView

FUEL_SHARES = [f"{fuel}_share" for fuel in FUELS]


def continent_decade_cube(silver_df: DataFrame) -> DataFrame:
    """Aggregate rows with an ISO code by snapshot and ``level``: 'continent_decade', 'continent', 'decade', 'all'."""
    # Pre-aggregate by ISO code so that the grouping sets replicate partial sums for each level, not raw rows.
    code_totals = (
        silver_df.filter(F.col("iso_code").isNotNull())
        .groupBy(
            SNAPSHOT, "continent", decade(F.col("year")).alias("decade"), "iso_code"
        )
        .agg(
            F.sum(measure("co2")).alias("co2"), F.count(measure("co2")).alias("values")
        )
    )
    keys = [SNAPSHOT, "continent", "decade"]
    grouping_sets = {
        "continent_decade": keys,
        "continent": [SNAPSHOT, "continent"],
        "decade": [SNAPSHOT, "decade"],
        "all": [SNAPSHOT],
    }
    cube = code_totals.groupingSets(list(grouping_sets.values()), *keys).agg(
        F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias("level"),
        total("co2").alias("total_co2"),
        safe_divide(F.sum("co2"), F.sum("values")).alias("avg_co2"),
        F.count_distinct("iso_code").alias("code_count"),
    )
    return cube.select(
        SNAPSHOT, "level", "continent", "decade", "total_co2", "avg_co2", "code_count"
    )


def fuel_mix(silver_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's four-fuel total (``fuel_co2``) and each fuel's share of it, from rows with an ISO code."""
    fuel_sums = [total(measure(f"{fuel}_co2")) for fuel in FUELS]
    fuel_total = sum(fuel_sums[1:], start=fuel_sums[0])
    shares = [
        safe_divide(fuel_sum, fuel_total).alias(name)
        for fuel_sum, name in zip(fuel_sums, FUEL_SHARES)
    ]
    return (
        silver_df.filter(F.col("iso_code").isNotNull())
        .groupBy(*by)
        .agg(fuel_total.alias("fuel_co2"), *shares)
    )


def group_totals(snapshot_df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Recompute each rollup's yearly total from its member ISO codes and join the published total.

    Groups in a membership cycle have the same codes, so each cycle is traversed and aggregated as a single group.
    """
    representatives = find_cycle_representatives(_group_edges(memberships))
    for join_key in ("group_name", "member_group"):
        joined = join_skewed(
            memberships,
            representatives.withColumnRenamed("node", join_key),
            [join_key],
            "left",
        )
        memberships = joined.withColumn(join_key, F.coalesce("leader", join_key)).drop(
            "leader"
        )

    has_code = F.col("iso_code").isNotNull()
    co2_sum = F.sum(measure("co2"))
    country_totals = (
        snapshot_df.filter(has_code)
        .groupBy("iso_code", "year")
        .agg(co2_sum.alias("co2"))
    )
    totals = stage(
        join_null_safe(
            _resolve_group_codes(stage(memberships)), country_totals, ["iso_code"]
        )
        .groupBy("group_name", "year")
        .agg(F.count("*").alias("code_count"), total("co2").alias("total_co2"))
    )
    cycle_members = representatives.withColumnRenamed("node", "group_name")
    member_totals = join_skewed(
        cycle_members,
        totals.withColumnRenamed("group_name", "leader"),
        ["leader"],
        "inner",
    )
    recomputed = totals.unionByName(member_totals.drop("leader"))
    rollups = snapshot_df.filter(~has_code).withColumnRenamed("country", "group_name")
    published = rollups.groupBy("group_name", "year").agg(
        co2_sum.alias("published_co2")
    )
    return recomputed.join(published, ["group_name", "year"], "left")


def totals_between_years(
    gold: SnapshotView, first_year: int, last_year: int
) -> DataFrame:
    """Sum emissions per snapshot and country over a year range, scanning only the fact files for those years."""
    fact = gold.read(FACT_EMISSIONS).filter(
        F.col("year").between(first_year, last_year)
    )
    totals = fact.groupBy(SNAPSHOT, "country_sk").agg(
        F.count_distinct("year").alias("year_count"), total("co2").alias("total_co2")
    )
    enriched = join_dimension_attributes(
        totals, gold.read(DIM_COUNTRY), EMISSIONS_BY_SNAPSHOT
    )
    return enriched.select(
        SNAPSHOT, "country_sk", "country_id", "country", "year_count", "total_co2"
    )


def _group_edges(memberships: DataFrame) -> DataFrame:
    return memberships.select(
        F.col("group_name").alias("source"), F.col("member_group").alias("target")
    )


def _resolve_group_codes(memberships: DataFrame) -> DataFrame:
    """Return the distinct (``group_name``, ``iso_code``) pairs for direct and nested memberships.

    The transitive closure covers only group-to-group edges. The far more numerous ISO codes are joined afterwards.
    """
    direct = stage(
        memberships.select("group_name", F.col("member_code").alias("iso_code"))
        .na.drop()
        .distinct()
    )
    nested = transitive_closure(_group_edges(memberships)).withColumnRenamed(
        "target", "group_name"
    )
    return direct.union(
        join_skewed(nested, direct, ["group_name"], "inner").select(
            "source", "iso_code"
        )
    ).distinct()
