"""Audits for data quality issues that the Silver quality gate does not catch, and their impact on Gold metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.cells import as_number
from emberlake.functions.names import quoted, unique_column_name
from emberlake.functions.numeric import measure, safe_divide, total, nan_to_null
from emberlake.model import IDENTITY_COLUMNS, SNAPSHOT
from emberlake.operators.cleaning import with_optional_text
from emberlake.operators.grouping import split_hot_keys

WORLD = "World"

_SERIES = ("country", SNAPSHOT)
_GRAIN = (*_SERIES, "year")


def find_grain_duplicates(silver: DataFrame) -> DataFrame:
    """Find country-years with multiple rows, distinguishing exact duplicates from conflicting rows."""
    count_col = unique_column_name(silver.columns, "copies")
    normal_rows, hot_rows = split_hot_keys(nan_to_null(silver), _SERIES, _GRAIN)
    hot_variants = hot_rows.groupBy(*map(quoted, silver.columns)).agg(
        F.count("*").alias(count_col)
    )
    variants = _count_duplicate_variants(
        normal_rows.repartition(*_SERIES), count_col
    ).unionByName(hot_variants)
    duplicate_count = F.col(count_col) - 1
    grain_stats = variants.groupBy(SNAPSHOT, "country", "year").agg(
        F.sum(count_col).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(F.when(duplicate_count > 0, F.col("co2") * duplicate_count)).alias(
            "repeated_co2"
        ),
        (~F.min("population").eqNullSafe(F.max("population"))).alias(
            "population_conflict"
        ),
    )
    return grain_stats.filter(F.col("row_count") > 1)


def code_conflicts(silver: DataFrame) -> DataFrame:
    """Report ISO codes with multiple names or continents, and the fact rows and emissions added by join fan-out."""
    members = (
        with_optional_text(silver, "continent")
        .filter(F.col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, "iso_code", "country", "continent")
        .agg(F.count("*").alias("rows"), F.sum(measure("co2")).alias("co2"))
    )
    extra_members = F.count("*") - 1
    code_stats = members.groupBy(SNAPSHOT, "iso_code").agg(
        F.count("*").alias("member_count"),
        F.min("country").alias("first_name"),
        F.max("country").alias("last_name"),
        F.sum("rows").alias("silver_rows"),
        (F.sum("rows") * extra_members).alias("extra_fact_rows"),
        (total("co2") * extra_members).alias("extra_co2"),
    )
    return code_stats.filter(F.col("member_count") > 1)


def reconcile_world_total(silver: DataFrame) -> DataFrame:
    """Reconcile each year's published world total and sum of all rows against the sum of rows with an ISO code."""
    co2 = measure("co2")
    has_code = F.col("iso_code").isNotNull()
    is_world = F.col("country") == WORLD
    coded_co2 = F.sum(F.when(has_code, co2))
    world_co2 = F.sum(F.when(~has_code & is_world, co2))
    return silver.groupBy(SNAPSHOT, "year").agg(
        coded_co2.alias("coded_co2"),
        world_co2.alias("world_co2"),
        F.sum(F.when(~has_code & ~is_world, co2)).alias("other_co2"),
        safe_divide(world_co2, coded_co2).alias("world_ratio"),
        safe_divide(F.sum(co2), coded_co2).alias("overcount_ratio"),
    )


def profile_measures(silver: DataFrame) -> DataFrame:
    """Profile each measure per snapshot: completeness, summary statistics, and year and ISO code coverage."""
    values = {
        name: as_number(silver, name)
        for name in silver.columns
        if name not in IDENTITY_COLUMNS
    }
    statistics = silver.groupBy(SNAPSHOT).agg(
        F.array(*(_measure_statistics(*item) for item in values.items())).alias("stats")
    )
    # Use one flag per code and measure to avoid a distinct count per measure, each of which would shuffle the codes.
    flags = [
        F.bool_or(value.isNotNull()).alias(f"has_{index}")
        for index, value in enumerate(values.values())
    ]
    code_flags = (
        silver.filter(F.col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, "iso_code")
        .agg(*flags)
    )
    coverage = code_flags.groupBy(SNAPSHOT).agg(
        F.array(*map(F.count_if, code_flags.columns[2:])).alias("codes")
    )
    measures = statistics.join(coverage, SNAPSHOT, "left").select(
        "*", F.posexplode("stats").alias("index", "measure")
    )
    return measures.select(
        SNAPSHOT,
        "measure.*",
        F.coalesce(F.get("codes", "index"), F.lit(0)).alias("code_count"),
    )


def _count_duplicate_variants(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows of duplicated country-years with their counts in ``count_col``, using a single sort."""
    keep_col = unique_column_name(df.columns, "keep")
    window = Window.partitionBy(*_GRAIN).orderBy(
        *(quoted(name) for name in df.columns if name not in _GRAIN)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates = df.withColumn(
        keep_col, F.count("*").over(unbounded_window) > 1
    ).filter(keep_col)
    # Identical rows tie, so rank gives the position of the first and the running count gives the position of the last.
    first = F.rank().over(window)
    last = F.count("*").over(window)
    counted = duplicates.withColumns(
        {count_col: last - first + 1, keep_col: F.row_number().over(window) == first}
    )
    return counted.filter(keep_col).drop(keep_col)


def _measure_statistics(name: str, value: Column) -> Column:
    year_with_value = F.when(value.isNotNull(), F.col("year"))
    return F.struct(
        F.lit(name).alias("measure"),
        F.count(value).alias("filled_rows"),
        (F.count("*") - F.count(value)).alias("null_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_dev"),
        F.min(year_with_value).alias("first_year"),
        F.max(year_with_value).alias("last_year"),
    )
