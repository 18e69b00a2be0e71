"""Per-country emissions forecasts based on recency-weighted growth rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.analytics.series import select_reported_rows, yearly_totals
from emberlake.functions.numeric import finite_amount, weighted_median

MIN_TRAINING_TOTALS = 5


@dataclass(frozen=True)
class GrowthModel:
    """Constant-growth model per ISO code. Rate and level are weighted medians, robust to misplaced decimal points.

    All training totals are used. Weights decay exponentially per observation, with separate half-lives for rate and
    level. Growth is measured over a lag of ``growth_span`` observations, or half the series length if that is smaller.
    Forecast growth is capped at an annual log rate of ``max_growth`` and applied for at most ``growth_years``.
    """

    growth_half_life: float = 5.0
    level_half_life: float = 2.5
    growth_span: int = 6
    max_growth: float = 0.25
    growth_years: int = 10

    def growth(self, points_desc: Column) -> Column:
        """Estimate the annual log growth rate from (``year``, ``total_co2``) points sorted newest first."""

        def annual_log_rate(new: Column, old: Column) -> Column:
            return (F.log(new["total_co2"]) - F.log(old["total_co2"])) / (
                new["year"] - old["year"]
            )

        size = F.size(points_desc)
        lagged = F.slice(
            points_desc,
            F.least(F.shiftright(size, 1), F.lit(self.growth_span)) + 1,
            size,
        )
        rate = F.coalesce(
            _recency_weighted_median(
                F.zip_with(points_desc, lagged, annual_log_rate), self.growth_half_life
            ),
            F.lit(0.0),
        )
        return F.greatest(
            F.least(rate, F.lit(self.max_growth)), F.lit(-self.max_growth)
        )

    def level(self, points_desc: Column, growth: Column) -> Column:
        """Estimate the level as the recency-weighted median of all totals projected to the latest year."""
        latest_year = F.get(points_desc, 0)["year"]
        projected = F.transform(
            points_desc,
            lambda point: self.grown(
                point["total_co2"], growth, latest_year - point["year"]
            ),
        )
        return _recency_weighted_median(projected, self.level_half_life)

    def grown(self, amount: Column, growth: Column, years: Column) -> Column:
        """Project ``amount`` forward by ``years``, compounding for at most ``growth_years``."""
        return amount * F.exp(growth * F.least(years, F.lit(self.growth_years)))


def forecast(
    snapshot: DataFrame,
    held_out_years: int = 3,
    horizon: int = 5,
    model: GrowthModel = GrowthModel(),
) -> DataFrame:
    """Forecast ``horizon`` years past the training data, which excludes the last ``held_out_years``.

    The result also includes each ISO code's last training total as ``baseline_co2``, and ``actual_co2`` where known.
    """
    last_year = select_reported_rows(snapshot).agg(F.max("year")).first()[0]
    cutoff = F.lit(last_year).cast("bigint") - held_out_years
    point = F.struct("year", "total_co2")
    is_training = F.col("year") <= cutoff
    # There is one point per year, so the collected lists stay small.
    series = (
        yearly_totals(snapshot)
        .groupBy("iso_code")
        .agg(
            F.sort_array(F.collect_list(F.when(is_training, point)), asc=False).alias(
                "newest_first"
            ),
            F.map_from_entries(F.collect_list(F.when(~is_training, point))).alias(
                "actuals"
            ),
        )
    )
    points = F.col("newest_first")
    growth = F.col("growth")
    latest = F.get(points, 0)
    fitted = (
        series.filter(F.size(points) >= MIN_TRAINING_TOTALS)
        .withColumn("growth", model.growth(points))
        .withColumn("level", model.level(points, growth))
    )
    return fitted.withColumn(
        "year", F.explode(F.sequence(cutoff + 1, cutoff + horizon))
    ).select(
        "iso_code",
        "year",
        latest["total_co2"].alias("baseline_co2"),
        F.try_element_at("actuals", "year").alias("actual_co2"),
        finite_amount(
            model.grown(F.col("level"), growth, F.col("year") - latest["year"])
        ).alias("forecast_co2"),
    )


def _recency_weighted_median(values_newest_first: Column, half_life: float) -> Column:
    return weighted_median(
        values_newest_first, lambda index: F.pow(0.5, index / half_life)
    )
