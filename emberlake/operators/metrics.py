"""Star schema aggregates, all derived from one table of totals per entity and period."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.cells import as_number
from emberlake.functions.numeric import safe_divide, round_scaled, total
from emberlake.model import EMISSIONS, Star
from emberlake.operators.ordering import add_dense_rank, top_n_per_group
from emberlake.operators.quality import require_columns

TOP_RANKS = 10

# Decimal places of the published metrics.
TOTAL_PLACES = 2
MEAN_PLACES = 4
PER_CAPITA_PLACES = 6


def entity_totals(df: DataFrame, star: Star = EMISSIONS) -> DataFrame:
    """Compute the measure's total, its ``value_count`` and, if available, the mean population per period and entity.

    Rows with a null key form one group per period. ``df`` may be the fact table or its denormalized source, in which
    case the totals carry the natural key. Looking up surrogate keys afterwards joins far fewer rows and is equivalent
    to aggregating the fact table, because every dimension member matches all rows with its natural key.
    """
    require_columns(df, star.measure)
    value = as_number(df, star.measure)
    aggregates = [total(value).alias(star.total), F.count(value).alias("value_count")]
    if star.population in df.columns:
        aggregates.append(F.avg(as_number(df, star.population)).alias(star.population))
    return df.groupBy(*star.scope, star.period, _entity_key_name(df, star)).agg(
        *aggregates
    )


def period_summary(totals_df: DataFrame, star: Star = EMISSIONS) -> DataFrame:
    """Compute the total, the mean over fact rows and the entity count per period.

    Rows with a null key, such as a world total, contribute to the total and the mean but not to the entity count.
    """
    return totals_df.groupBy(*star.scope, star.period).agg(
        round_scaled(F.sum(star.total), TOTAL_PLACES).alias(star.total),
        round_scaled(
            safe_divide(F.sum(star.total), F.sum("value_count")), MEAN_PLACES
        ).alias(f"avg_{star.measure}"),
        F.count(star.key_name).alias(f"{star.key_name.removesuffix('_sk')}_count"),
    )


def top_entities(
    totals_df: DataFrame, star: Star = EMISSIONS, n: int = TOP_RANKS
) -> DataFrame:
    """Return the entities with the top ``n`` totals per period, including ties, with their dense ``rank``."""
    entities_df = _drop_null_keys(totals_df, star).select(
        *star.scope, star.period, star.key_name, star.total
    )
    return top_n_per_group(entities_df, [*star.scope, star.period], star.total, n)


def rank_entities(totals_df: DataFrame, star: Star = EMISSIONS) -> DataFrame:
    """Return each entity's total with its dense ``rank`` within the period."""
    metric_cols = [
        name for name in (star.total, star.population) if name in totals_df.columns
    ]
    entities_df = _drop_null_keys(totals_df, star).select(
        *star.scope, star.period, star.key_name, *metric_cols
    )
    return add_dense_rank(
        entities_df, [*star.scope, star.period], star.total, spread_by=[star.key_name]
    )


def per_capita(
    totals_df: DataFrame, star: Star = EMISSIONS, scale: float = 1.0
) -> DataFrame:
    """Compute per-capita totals where the mean population is positive. ``scale`` converts units before rounding."""
    require_columns(totals_df, star.population)
    per_capita_value = round_scaled(
        safe_divide(F.col(star.total) * scale, star.population), PER_CAPITA_PLACES
    )
    valid_df = _drop_null_keys(totals_df, star).filter(F.col(star.population) > 0)
    return valid_df.select(
        *star.scope,
        star.period,
        star.key_name,
        per_capita_value.alias(f"{star.measure}_per_capita"),
    )


def unpivot_measures(
    df: DataFrame, star: Star = EMISSIONS, avg_measures: Collection[str] = ()
) -> DataFrame:
    """Unpivot to one row per entity, period and non-null ``measure``, with its ``amount`` and ``value_count``.

    Every column other than keys and attributes is a measure. Those in ``avg_measures`` are averaged and the rest are
    summed. Like :func:`entity_totals`, this accepts the fact table or its denormalized source.
    """
    keys = [*star.scope, _entity_key_name(df, star), star.period]
    measure_cols = [
        name
        for name in df.columns
        if name not in {*keys, *star.attributes, *star.optional_attributes}
    ]
    aggregates = [
        F.struct(
            F.lit(name).alias("measure"),
            (F.avg if name in avg_measures else F.sum)(as_number(df, name)).alias(
                "amount"
            ),
            F.count(as_number(df, name)).alias("value_count"),
        )
        for name in measure_cols
    ]
    wide_df = df.groupBy(*keys).agg(F.array(*aggregates).alias("figures"))
    return wide_df.select(*keys, F.inline("figures")).filter(F.col("value_count") > 0)


def _entity_key_name(df: DataFrame, star: Star) -> str:
    return star.natural_key if star.natural_key in df.columns else star.key_name


def _drop_null_keys(totals_df: DataFrame, star: Star) -> DataFrame:
    return totals_df.filter(F.col(star.key_name).isNotNull())
