"""Corrections: a change feed of ``upsert`` and ``delete`` operations on entire country-years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.cells import as_number
from emberlake.functions.numeric import measure, nan_to_null
from emberlake.model import DATASET, FIRST_YEAR, SNAPSHOT, last_valid_year
from emberlake.operators.joins import join_skewed
from emberlake.operators.quality import QualityError, enforce_rules
from emberlake.plans import gate
from emberlake.sources.dates import DateLike, as_date, filter_snapshot
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import staged

KEY = ["iso_code", "year"]
REJECTED_CORRECTIONS = "rejected_corrections"
LATEST_CORRECTIONS_SCHEMA = (
    "iso_code string, year bigint, issued_at timestamp_ntz, correction_id bigint, change_kind string, "
    "country string, population double, co2 double"
)

_MEASURE_COLUMNS = ("population", "co2")
# Field order matters: the first two fields determine which correction is the latest.
_PAYLOAD_COLUMNS = (
    "issued_at",
    "correction_id",
    "change_kind",
    "country",
    *_MEASURE_COLUMNS,
)


def is_upsert() -> Column:
    """Return whether a correction is an upsert."""
    return F.col("change_kind") == "upsert"


def is_valid(current_year: int | None = None) -> Column:
    """Return whether a correction has a valid key and is a delete or an upsert that passes the Silver quality gate."""
    has_valid_key = F.col("iso_code").isNotNull() & F.col("year").between(
        FIRST_YEAR, last_valid_year(current_year)
    )
    is_valid_upsert = (
        is_upsert()
        & F.col("country").isNotNull()
        & (F.coalesce(measure("co2"), F.lit(0.0)) >= 0)
    )
    return F.coalesce(
        has_valid_key & ((F.col("change_kind") == "delete") | is_valid_upsert),
        F.lit(False),
    )


def get_latest_corrections(
    corrections: DataFrame, current_year: int | None = None
) -> DataFrame:
    """Return the last-issued valid correction per ISO code and year. Supports streaming, with one state row per key."""
    valid_df = nan_to_null(corrections).filter(is_valid(current_year))
    return (
        valid_df.groupBy(*KEY)
        .agg(F.max(F.struct(*_PAYLOAD_COLUMNS)).alias("winner"))
        .select(*KEY, "winner.*")
    )


def split_by_month(
    corrections: DataFrame, timestamp_column: str
) -> list[tuple[date, DataFrame]]:
    """Split corrections by the month of ``timestamp_column`` into (month start, batch) pairs, oldest first."""
    month = F.trunc(F.col(timestamp_column).cast("date"), "month")
    month_starts = sorted(
        row[0] for row in corrections.select(month).distinct().collect()
    )
    return [(day, corrections.filter(month == F.lit(day))) for day in month_starts]


def apply_corrections(df: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Delete all rows of each corrected country-year, and insert one row for each upsert.

    The result has the columns of ``df``; any that the corrections lack are null in the inserted rows.
    """
    upserts = latest_corrections.filter(is_upsert()).select(
        *(name for name in latest_corrections.columns if name in df.columns)
    )
    unchanged_df = join_skewed(df, latest_corrections.select(*KEY), KEY, "left_anti")
    return unchanged_df.unionByName(upserts, allowMissingColumns=True).to(
        df.schema.toNullable()
    )


def publish_corrected_snapshot(
    lake: Lake,
    snapshot: DataFrame,
    corrections: DataFrame,
    new_date: DateLike,
    current_year: int | None = None,
) -> None:
    """Apply corrections to one Silver snapshot and publish the result as the snapshot for ``new_date``.

    Upserted rows carry their ``correction_id``. Invalid corrections go to the Silver table ``rejected_corrections``.
    Raises ``QualityError``, with nothing written, if the result would violate a Silver quality rule or would
    overwrite the source snapshot.
    """
    day = as_date(new_date)
    if SNAPSHOT in snapshot.columns and not filter_snapshot(snapshot, day).isEmpty():
        raise QualityError(
            "new_date", f"{day} is the date of the snapshot that is to be corrected"
        )
    # Cast measures to double: a column inferred as integer or string could not hold a corrected value.
    measure_casts = {
        name: as_number(snapshot, name)
        for name in _MEASURE_COLUMNS
        if name in snapshot.columns
    }
    df = nan_to_null(snapshot.drop(SNAPSHOT)).withColumns(measure_casts)
    if "correction_id" not in df.columns:
        df = df.withColumn("correction_id", F.lit(None).cast("bigint"))
    latest_corrections = get_latest_corrections(corrections, current_year)
    if "continent" in df.columns:
        # Corrections have no continent. A null would add a second dimension member for the code, duplicating Gold rows.
        continents = df.groupBy("iso_code", "country").agg(
            F.min("continent").alias("continent")
        )
        latest_corrections = latest_corrections.join(
            continents, ["iso_code", "country"], "left"
        )
    rejected_df = corrections.filter(~is_valid(current_year)).distinct()
    with staged(latest_corrections) as staged_corrections, lake.silver.release(
        [day]
    ) as release:
        tables = {
            DATASET: apply_corrections(df, staged_corrections),
            REJECTED_CORRECTIONS: rejected_df,
        }
        enforce_rules(tables[DATASET], gate.table_rules(current_year))
        release.write_all(
            {
                name: table.select(F.lit(day).alias(SNAPSHOT), "*")
                for name, table in tables.items()
            }
        )
