"""Distribution of per-capita emissions across countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import measure, safe_divide
from emberlake.model import SNAPSHOT
from emberlake.operators.ordering import add_running_sum

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Gini coefficients smaller than this are rounding noise.
GINI_TOLERANCE = 1e-9


def compute_gini(silver: DataFrame) -> DataFrame:
    """Compute overall per-capita emissions and the population-weighted Gini coefficient per snapshot and year.

    The coefficient is defined as a sum over all country pairs. With countries sorted by per-capita emissions, it
    reduces to summing emissions * (population below - population above), which only needs a running sum.
    """
    # Tie order is irrelevant. The partition ID salts large ties as well as the ISO code would, in far fewer bytes.
    totals = (
        _country_totals_with_population(silver)
        .filter(F.col("co2").isNotNull())
        .withColumn("task", F.spark_partition_id())
    )
    sort_keys = [safe_divide("co2", "population"), "task"]
    cumulative = add_running_sum(
        totals.drop("iso_code"),
        [SNAPSHOT, "year"],
        sort_keys,
        "population",
        "people_so_far",
    )
    total_co2 = F.sum("co2")
    total_pop = F.sum("population")
    gini = (
        safe_divide(
            F.sum(F.col("co2") * (2 * F.col("people_so_far") - F.col("population"))),
            total_pop * total_co2,
        )
        - 1
    )
    return cumulative.groupBy(SNAPSHOT, "year").agg(
        F.count("*").alias("code_count"),
        safe_divide(total_co2, total_pop).alias("co2_per_capita"),
        F.when(gini < GINI_TOLERANCE, 0.0).otherwise(gini).alias("gini"),
    )


def per_capita_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Approximate per-capita emission percentiles per snapshot and year, with rank error at most 1/``accuracy``."""
    co2_per_capita = safe_divide(F.coalesce("co2", F.lit(0.0)), "population")
    quantiles = F.percentile_approx(
        co2_per_capita, [percentile / 100 for percentile in percentiles], accuracy
    )
    yearly_stats = (
        _country_totals_with_population(silver)
        .groupBy(SNAPSHOT, "year")
        .agg(F.count("*").alias("code_count"), quantiles.alias("quantiles"))
    )
    by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    exploded = yearly_stats.select(
        "*", F.explode(by_percentile).alias("percentile", "co2_per_capita")
    )
    return exploded.select(
        SNAPSHOT, "year", "percentile", "code_count", "co2_per_capita"
    )


def _country_totals_with_population(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, "year", "iso_code")
        .agg(
            F.sum(measure("co2")).alias("co2"),
            F.avg(measure("population")).alias("population"),
        )
        .filter(F.col("population") > 0)
    )
