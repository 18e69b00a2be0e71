"""Queries that build the Gold tables and read results from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.analytics.rollups import totals_between_years
from emberlake.functions.numeric import total
from emberlake.model import (
    DIM_COUNTRY,
    FACT_EMISSIONS,
    GLOBAL_BY_YEAR,
    PER_CAPITA,
    SNAPSHOT,
    TOP_EMITTERS,
    Star,
)
from emberlake.operators.metrics import entity_totals, top_entities
from emberlake.operators.star import (
    build_dimension,
    join_dimension_attributes,
    build_fact_from_totals,
)
from emberlake.plans.gold import MEASURES_LONG, RANKING, backfill_gold, run_gold
from emberlake.queries import inputs
from emberlake.sources.dates import get_latest_date
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import stage
from emberlake.sources.tables import read_table

ORDERS = Star(
    natural_key="o_custkey",
    id_name="customer_id",
    key_name="customer_sk",
    period="year",
    measure="price",
    attributes=("customer_name",),
)

# The column whose sum serves as the control total of each table.
CONTROL_COLUMNS = {
    DIM_COUNTRY: "country_sk",
    FACT_EMISSIONS: "co2",
    GLOBAL_BY_YEAR: "total_co2",
    TOP_EMITTERS: "total_co2",
    PER_CAPITA: "co2_per_capita",
}


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's country dimension, with consecutive surrogate keys ordered by ISO code."""
    return _publish_latest(spark, data_dir, DIM_COUNTRY)


def fact_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's fact table: all rows and measures, with their surrogate keys."""
    return _publish_latest(spark, data_dir, FACT_EMISSIONS)


def agg_global_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total emissions, mean emissions and the country count for each year."""
    return _publish_latest(spark, data_dir, GLOBAL_BY_YEAR)


def agg_top_emitters_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the ten highest totals in each year."""
    return _publish_latest(spark, data_dir, TOP_EMITTERS)


def agg_emissions_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-capita emissions for each country and year."""
    return _publish_latest(spark, data_dir, PER_CAPITA)


def country_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total emissions, population and rank for each country and year."""
    return _publish_latest(spark, data_dir, RANKING)


def fact_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with one row per country, year and measure."""
    return _publish_latest(spark, data_dir, MEASURES_LONG)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five Gold tables of the latest snapshot, and return each one's row count and control total."""
    lake = Lake.fresh(spark)
    silver_df = inputs.silver(spark, data_dir)
    run_gold(lake, get_latest_date(silver_df), silver_df)
    gold = lake.gold.view()
    control_total_dfs = [
        gold.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            total(F.col(column).cast("double")).alias("value_sum"),
        )
        for table, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, control_total_dfs)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold for every snapshot, and summarize the stored tables by snapshot and year."""
    lake = Lake.fresh(spark)
    backfill_gold(lake, inputs.silver(spark, data_dir))
    gold, grain = lake.gold.view(), [SNAPSHOT, "year"]
    top_emitter_sk = F.min(F.when(F.col("rank") == 1, F.col("country_sk")))
    summary_dfs = [
        gold.read(FACT_EMISSIONS).groupBy(*grain).agg(F.count("*").alias("fact_rows")),
        gold.read(GLOBAL_BY_YEAR).select(*grain, "country_count"),
        gold.read(TOP_EMITTERS)
        .groupBy(*grain)
        .agg(F.count("*").alias("top_rows"), top_emitter_sk.alias("leader_sk")),
        gold.read(PER_CAPITA)
        .groupBy(*grain)
        .agg(F.count("*").alias("per_capita_rows")),
    ]
    count_columns = ["fact_rows", "country_count", "top_rows", "per_capita_rows"]
    joined_df = reduce(lambda left, right: left.join(right, grain, "left"), summary_dfs)
    return joined_df.na.fill(0, count_columns).select(
        *grain, *count_columns, "leader_sk"
    )


def star_year_range_scan(
    spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2020
) -> DataFrame:
    """Publish the star schema for every snapshot, and query each country's total emissions over a range of years."""
    lake = Lake.fresh(spark)
    backfill_gold(
        lake, inputs.silver(spark, data_dir), tables=[DIM_COUNTRY, FACT_EMISSIONS]
    )
    return totals_between_years(lake.gold.view(), first_year, last_year)


def star_on_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the star schema builders to orders, and return the customers with the ten highest totals in each year."""
    orders_df = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
        .select(
            "o_custkey",
            F.year("o_orderdate").cast("bigint").alias("year"),
            F.col("o_totalprice").alias("price"),
        )
    )
    customers_df = read_table(spark, data_dir, "customer").select(
        F.col("c_custkey").alias("o_custkey"), F.col("c_name").alias("customer_name")
    )
    dim_df = stage(
        build_dimension(
            orders_df.select("o_custkey")
            .distinct()
            .join(customers_df, "o_custkey", "left"),
            ORDERS,
        )
    )
    top_customers_df = top_entities(
        build_fact_from_totals(entity_totals(orders_df, ORDERS), dim_df, ORDERS), ORDERS
    )
    enriched_df = join_dimension_attributes(top_customers_df, dim_df, ORDERS)
    return enriched_df.select(
        "year", "customer_sk", "customer_id", "customer_name", "total_price", "rank"
    )


def _publish_latest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = Lake.fresh(spark)
    silver_df = inputs.silver(spark, data_dir)
    latest_date = get_latest_date(silver_df)
    run_gold(lake, latest_date, silver_df, tables=[table])
    return lake.gold.read(table, latest_date).drop(SNAPSHOT)
