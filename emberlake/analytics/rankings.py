"""Rankings of top emitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.analytics.series import yearly_totals
from emberlake.functions.numeric import safe_divide
from emberlake.operators.metrics import TOP_RANKS, entity_totals, rank_entities
from emberlake.operators.ordering import top_n_per_group
from emberlake.operators.star import (
    build_dimension,
    join_dimension_attributes,
    build_fact_from_totals,
)
from emberlake.sources.scratch import stage


def top_emitters_report(snapshot: DataFrame, n: int = TOP_RANKS) -> DataFrame:
    """Return each year's top ``n`` dimension members with their name, ``share`` of emissions and prior-year rank."""
    dimension, ranked = _ranked_members(snapshot.drop("population"))
    top_n = stage(ranked.filter(F.col("rank") <= n))
    join_keys = ["year", "country_sk"]
    previous_ranks = ranked.select(
        (F.col("year") + 1).alias("year"),
        "country_sk",
        F.col("rank").alias("previous_rank"),
    )
    # One row per year, so this is small enough to broadcast.
    totals_by_year = F.broadcast(
        ranked.groupBy("year").agg(F.sum("total_co2").alias("all_co2"))
    )
    report = (
        join_dimension_attributes(top_n, dimension)
        .join(totals_by_year, "year")
        .join(previous_ranks.join(top_n, join_keys, "left_semi"), join_keys, "left")
    )
    share = safe_divide("total_co2", "all_co2").alias("share")
    return report.select(
        *join_keys, "country_id", "country", "total_co2", "rank", share, "previous_rank"
    )


def top_per_capita(snapshot: DataFrame, n: int = TOP_RANKS) -> DataFrame:
    """Return each year's top ``n`` members by per-capita emissions, with their ``total_rank`` by total emissions."""
    dimension, ranked = _ranked_members(snapshot)
    with_population = ranked.withColumnRenamed("rank", "total_rank").filter(
        F.col("population") > 0
    )
    per_capita = with_population.withColumn(
        "co2_per_capita", safe_divide("total_co2", "population")
    )
    top_n = join_dimension_attributes(
        top_n_per_group(per_capita, ["year"], "co2_per_capita", n), dimension
    )
    return top_n.select(
        "year",
        "country_sk",
        "country",
        "population",
        "co2_per_capita",
        "rank",
        "total_rank",
    )


def top_rank_streaks(snapshot: DataFrame, n: int = TOP_RANKS) -> DataFrame:
    """Find each streak of consecutive years in which an ISO code ranked in the top ``n``."""
    top_n = top_n_per_group(yearly_totals(snapshot), ["year"], "total_co2", n)
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy("iso_code").orderBy("year")
    )
    streaks = (
        top_n.withColumn("spell", streak_id)
        .groupBy("iso_code", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("rank").alias("best_rank"),
            F.sum("total_co2").alias("spell_co2"),
        )
    )
    return streaks.drop("spell")


def _ranked_members(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    dimension = stage(build_dimension(snapshot))
    return dimension, rank_entities(
        build_fact_from_totals(entity_totals(snapshot), dimension)
    )
