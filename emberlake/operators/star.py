"""Splitting a flat table into a dimension and a fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import quoted
from emberlake.functions.numeric import nan_to_null
from emberlake.model import EMISSIONS, Star
from emberlake.operators.joins import join_skewed
from emberlake.operators.ordering import add_surrogate_key
from emberlake.operators.quality import require_columns


def build_dimension(rows: DataFrame, star: Star = EMISSIONS) -> DataFrame:
    """The distinct members that have a natural key, numbered from 1 by key and then attributes, nulls last.

    A member is a key together with its attributes, so a key that appears under two names gives two members.
    """
    require_columns(rows, star.natural_key, *star.attributes)
    described_by = [
        star.natural_key,
        *star.attributes,
        *(a for a in star.optional_attributes if a in rows.columns),
    ]
    members = (
        rows.filter(F.col(star.natural_key).isNotNull())
        .select(*star.scope, *described_by)
        .distinct()
    )
    order = [F.asc_nulls_last(name) for name in described_by]
    numbered = add_surrogate_key(members, order, star.key_name, star.per_snapshot)
    return numbered.withColumnRenamed(star.natural_key, star.id_name)


def lookup_surrogate_key(
    rows: DataFrame, dimension: DataFrame, star: Star = EMISSIONS
) -> DataFrame:
    """Replace the natural key by the surrogate key: one row per matching member, or one with null if there is none.

    Pass a stored dimension where possible, so that its size is known and a small one is broadcast.
    """
    return join_skewed(
        rows, _key_mapping(dimension, star), [*star.scope, star.natural_key], "left"
    ).drop(star.natural_key)


def build_fact(
    rows: DataFrame, dimension: DataFrame, star: Star = EMISSIONS
) -> DataFrame:
    """Every row with its surrogate key and period first, then all its measures, with null for NaN."""
    require_columns(rows, star.natural_key, star.period)
    measures = nan_to_null(rows.drop(*star.attributes, *star.optional_attributes))
    return _select_keys_first(lookup_surrogate_key(measures, dimension, star), star)


def build_fact_from_totals(
    totals: DataFrame, dimension: DataFrame, star: Star = EMISSIONS
) -> DataFrame:
    """:func:`build_fact` for rows that are already summed per natural key and period, among which no key is hot."""
    keyed = totals.join(
        _key_mapping(dimension, star), [*star.scope, star.natural_key], "left"
    )
    return _select_keys_first(keyed.drop(star.natural_key), star)


def join_dimension_attributes(
    rows: DataFrame, dimension: DataFrame, star: Star = EMISSIONS
) -> DataFrame:
    """Add the natural key and attributes of each row's member. Rows without a surrogate key are left out."""
    return rows.join(dimension, [*star.scope, star.key_name])


def _key_mapping(dimension: DataFrame, star: Star) -> DataFrame:
    return dimension.select(
        *star.scope, F.col(star.id_name).alias(star.natural_key), star.key_name
    )


def _select_keys_first(keyed: DataFrame, star: Star) -> DataFrame:
    leading = [*star.scope, star.key_name, star.period]
    return keyed.select(
        *leading, *(quoted(name) for name in keyed.columns if name not in leading)
    )
