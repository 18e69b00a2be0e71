"""Time series analysis of yearly emissions per country.

Rows are first aggregated by ISO code and year. Silver years range from 1750 to the present, so each window partition
or group holds at most a few hundred rows, regardless of the number of input rows for that code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emberlake.functions.numeric import array_median, measure, safe_divide

# Slopes smaller than this are rounding noise.
FLAT_SLOPE = 1e-9


def select_reported_rows(snapshot_df: DataFrame) -> DataFrame:
    """Select ``iso_code``, ``year`` and ``co2``, dropping rows with a null code or a null or NaN ``co2``."""
    df = snapshot_df.select(
        "iso_code", "year", F.col("co2").cast("double").alias("co2")
    )
    return df.filter(
        F.col("iso_code").isNotNull() & F.col("co2").isNotNull() & ~F.isnan("co2")
    )


def yearly_totals(snapshot_df: DataFrame) -> DataFrame:
    """Compute ``total_co2`` for each ISO code and year with reported emissions."""
    return (
        select_reported_rows(snapshot_df)
        .groupBy("iso_code", "year")
        .agg(F.sum("co2").alias("total_co2"))
    )


def growth(snapshot_df: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each ISO code's year-over-year change and trailing moving average over ``window_years``."""
    is_consecutive = F.lag("year").over(_year_window()) == F.col("year") - 1
    prev_total = F.when(is_consecutive, F.lag("total_co2").over(_year_window()))
    trailing_window = _year_window().rangeBetween(1 - window_years, 0)
    return yearly_totals(snapshot_df).withColumns(
        {
            "change_co2": F.col("total_co2") - prev_total,
            "growth_rate": safe_divide(F.col("total_co2") - prev_total, prev_total),
            "moving_avg_co2": F.avg("total_co2").over(trailing_window),
            "window_years": F.count("*").over(trailing_window),
        }
    )


def cumulative(snapshot_df: DataFrame) -> DataFrame:
    """Compute each ISO code's cumulative emissions by year and its share of the cumulative total of all codes."""
    global_totals = (
        select_reported_rows(snapshot_df).groupBy("year").agg(F.sum("co2").alias("co2"))
    )
    # One row per year, so this is small enough for an unpartitioned window and a broadcast join.
    global_cumulative = global_totals.select(
        "year", F.sum("co2").over(Window.orderBy("year")).alias("all_so_far")
    )
    per_code = yearly_totals(snapshot_df).withColumn(
        "cumulative_co2", F.sum("total_co2").over(_year_window())
    )
    share = safe_divide("cumulative_co2", "all_so_far")
    return per_code.join(F.broadcast(global_cumulative), "year").select(
        *per_code.columns, share.alias("historic_share")
    )


def find_peaks(snapshot_df: DataFrame) -> DataFrame:
    """Find each ISO code's peak (earliest year on ties), latest total and relative ``decline`` from the peak."""
    peak = F.max(F.struct("total_co2", (-F.col("year")).alias("earliness")))
    summary = (
        yearly_totals(snapshot_df)
        .groupBy("iso_code")
        .agg(
            (-peak["earliness"]).alias("peak_year"),
            peak["total_co2"].alias("peak_co2"),
            F.max("year").alias("last_year"),
            F.max_by("total_co2", "year").alias("last_co2"),
        )
    )
    return summary.withColumn(
        "decline", safe_divide(F.col("peak_co2") - F.col("last_co2"), "peak_co2")
    )


def interpolate_gaps(snapshot_df: DataFrame) -> DataFrame:
    """Linearly interpolate missing years within each ISO code's series, recording the gap length in ``gap_years``."""
    segments = yearly_totals(snapshot_df).withColumns(
        {
            "span": F.coalesce(
                F.lead("year").over(_year_window()) - F.col("year"), F.lit(1)
            ),
            "rise": F.lead("total_co2").over(_year_window()) - F.col("total_co2"),
        }
    )
    step = F.col("step")
    span = F.col("span")
    start_co2 = F.col("total_co2")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        "iso_code",
        (F.col("year") + step).alias("year"),
        F.when(step == 0, start_co2)
        .otherwise(start_co2 + F.col("rise") * step / span)
        .alias("total_co2"),
        F.when(step == 0, 0).otherwise(span - 1).alias("gap_years"),
    )


def detect_spikes(
    snapshot_df: DataFrame,
    factor: float = 3.0,
    radius: int = 3,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return totals more than ``factor`` times above or below the median of neighbours within ``radius`` years."""
    preceding = F.collect_list("total_co2").over(
        _year_window().rangeBetween(-radius, -1)
    )
    following = F.collect_list("total_co2").over(_year_window().rangeBetween(1, radius))
    with_neighbours = yearly_totals(snapshot_df).withColumn(
        "neighbours", F.concat(preceding, following)
    )
    candidates = with_neighbours.filter(F.size("neighbours") >= min_neighbours).select(
        "iso_code",
        "year",
        "total_co2",
        array_median(F.col("neighbours")).alias("neighbour_median"),
    )
    value = F.col("total_co2")
    median = F.col("neighbour_median")
    direction = F.when(value > factor * median, "high").when(
        median > factor * value, "low"
    )
    return candidates.withColumn("direction", direction).filter(
        F.col("direction").isNotNull() & (median > 0)
    )


def fit_trends(snapshot_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each ISO code's yearly totals and return its ``slope``, means and R-squared."""
    slope = F.regr_slope("total_co2", "year")
    is_flat = F.abs(slope) < FLAT_SLOPE
    trends = (
        yearly_totals(snapshot_df)
        .groupBy("iso_code")
        .agg(
            F.count("*").alias("year_count"),
            F.when(is_flat, 0.0).otherwise(slope).alias("slope"),
            F.avg("year").alias("mean_year"),
            F.avg("total_co2").alias("mean_co2"),
            F.when(is_flat, 0.0)
            .otherwise(F.regr_r2("total_co2", "year"))
            .alias("r_squared"),
        )
    )
    return trends.filter(F.col("year_count") >= min_years)


def carbon_intensity(snapshot_df: DataFrame, lookback_years: int = 10) -> DataFrame:
    """Compute emissions per unit of GDP and flag decoupling: GDP rose while emissions fell over ``lookback_years``."""
    metrics = (
        snapshot_df.filter(F.col("iso_code").isNotNull())
        .groupBy("iso_code", "year")
        .agg(F.sum(measure("co2")).alias("co2"), F.avg(measure("gdp")).alias("gdp"))
        .filter(F.col("co2").isNotNull() & (F.col("gdp") > 0))
    )
    base_window = _year_window().rangeBetween(-lookback_years, -lookback_years)
    decoupled = (F.col("gdp") > F.first("gdp").over(base_window)) & (
        F.col("co2") < F.first("co2").over(base_window)
    )
    return metrics.select(
        "iso_code",
        "year",
        safe_divide("co2", "gdp").alias("co2_per_gdp"),
        decoupled.alias("decoupled"),
    )


def decompose_change(snapshot_df: DataFrame) -> DataFrame:
    """Decompose each year-over-year change in emissions into four additive effects.

    The Kaya identity expresses emissions as the product of population, GDP per capita (affluence), energy per unit of
    GDP and emissions per unit of energy. Weighting each factor's log change by the logarithmic mean of the two totals
    leaves no residual (Ang, "The LMDI approach to decomposition analysis", 2005). All four metrics must be positive
    in both years.
    """
    metrics = (
        snapshot_df.filter(F.col("iso_code").isNotNull())
        .groupBy("iso_code", "year")
        .agg(
            F.avg(measure("population")).alias("population"),
            F.avg(measure("gdp")).alias("gdp"),
            F.sum(measure("energy_use")).alias("energy"),
            F.sum(measure("co2")).alias("co2"),
        )
        .filter("population > 0 AND gdp > 0 AND energy > 0 AND co2 > 0")
    )
    with_previous = metrics.withColumn(
        "before", F.lag(F.struct(*metrics.columns)).over(_year_window())
    )
    pop_ratio, gdp_ratio, energy_ratio, co2_ratio = (
        F.col(name) / F.col("before")[name] for name in metrics.columns[2:]
    )
    log_mean = F.col("before.co2") * F.coalesce(
        safe_divide(co2_ratio - 1, F.log(co2_ratio)), F.lit(1.0)
    )
    return with_previous.filter(F.col("before.year") == F.col("year") - 1).select(
        "iso_code",
        "year",
        (F.col("co2") - F.col("before.co2")).alias("change_co2"),
        (log_mean * F.log(pop_ratio)).alias("population_effect"),
        (log_mean * F.log(safe_divide(gdp_ratio, pop_ratio))).alias("affluence_effect"),
        (log_mean * F.log(safe_divide(energy_ratio, gdp_ratio))).alias(
            "energy_intensity_effect"
        ),
        (log_mean * F.log(safe_divide(co2_ratio, energy_ratio))).alias(
            "carbon_intensity_effect"
        ),
    )


def _year_window() -> WindowSpec:
    return Window.partitionBy("iso_code").orderBy("year")
