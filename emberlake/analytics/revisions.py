"""Change detection between consecutive Silver snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import differs, measure
from emberlake.model import EMISSIONS_BY_SNAPSHOT, REVISION_TOLERANCE, SNAPSHOT
from emberlake.operators.cleaning import with_optional_text
from emberlake.operators.history import (
    pair_consecutive_snapshots,
    presence_change,
    snapshot_calendar,
)
from emberlake.operators.star import build_dimension


def diff_snapshots(
    silver: DataFrame, tolerance: float = REVISION_TOLERANCE
) -> DataFrame:
    """Return the country-years 'added', 'removed' or 'revised' in each snapshot, with their old and new values."""
    country_years = (
        silver.filter(F.col("iso_code").isNotNull())
        .groupBy(SNAPSHOT, "iso_code", "year")
        .agg(
            F.sum(measure("co2")).alias("co2"),
            F.avg(measure("population")).alias("population"),
        )
    )
    measures = ["co2", "population"]
    pairs = pair_consecutive_snapshots(
        country_years, snapshot_calendar(silver), ["iso_code", "year"], measures
    )
    co2_changed, population_changed = (
        differs(F.col("old")[name], F.col("new")[name], tolerance) for name in measures
    )
    change = presence_change().when(co2_changed | population_changed, "revised")
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in measures
        for side in ("old", "new")
    ]
    return pairs.filter(change.isNotNull()).select(
        SNAPSHOT, "iso_code", "year", change.alias("change"), *value_cols
    )


def detect_key_drift(silver: DataFrame) -> DataFrame:
    """Compare each dimension member's surrogate key across consecutive snapshots, so stored keys can be remapped."""
    member_keys = ["country_id", "country", "continent"]
    dimensions = build_dimension(
        with_optional_text(silver, "continent"), EMISSIONS_BY_SNAPSHOT
    )
    pairs = pair_consecutive_snapshots(
        dimensions, snapshot_calendar(silver), member_keys, ["country_sk"]
    )
    old_sk = F.col("old.country_sk")
    new_sk = F.col("new.country_sk")
    change = presence_change().when(old_sk != new_sk, "shifted").otherwise("same")
    return pairs.select(
        SNAPSHOT,
        *member_keys,
        old_sk.alias("old_sk"),
        new_sk.alias("new_sk"),
        change.alias("change"),
    )
