"""Gold jobs: model Silver snapshots as a star schema and precompute dashboard aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.model import (
    COUNTRY_WIDE_MEASURES,
    DATASET,
    DIM_COUNTRY,
    FACT_EMISSIONS,
    GLOBAL_BY_YEAR,
    GOLD_TABLES,
    PER_CAPITA,
    SNAPSHOT,
    TOP_EMITTERS,
)
from emberlake.model import EMISSIONS_BY_SNAPSHOT as STAR
from emberlake.operators import metrics
from emberlake.operators.quality import QualityError, require_columns
from emberlake.operators.star import build_dimension, build_fact, build_fact_from_totals
from emberlake.session import run_concurrently
from emberlake.sources.dates import (
    DateLike,
    NoSnapshotError,
    as_date,
    filter_snapshot,
    list_table_dates,
)
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import staged
from emberlake.sources.snapshots import SnapshotView

RANKING = "country_year_ranking"
MEASURES_LONG = "fact_measures_long"
LINEAGE = "fact_lineage"

# The measures each table requires, in addition to the dimension columns and the year.
REQUIRED_MEASURES = {
    DIM_COUNTRY: (),
    FACT_EMISSIONS: (),
    MEASURES_LONG: (),
    GLOBAL_BY_YEAR: ("co2",),
    TOP_EMITTERS: ("co2",),
    PER_CAPITA: ("co2", "population"),
    RANKING: ("co2", "population"),
}

# Called with each table's name and snapshot dates after it is written and before it is published.
ProgressCallback = Callable[[str, Sequence[date]], None]


def run_gold(
    lake: Lake,
    snapshot_date: DateLike,
    silver: DataFrame | None = None,
    tables: Sequence[str] = GOLD_TABLES,
    progress: ProgressCallback | None = None,
    dataset: str = DATASET,
) -> None:
    """Build the Gold tables for one Silver snapshot and publish them together, overwriting only that date.

    Pass ``silver`` to use a table of snapshots stored outside this lake; by default the lake's own ``dataset`` is read.
    """
    day = as_date(snapshot_date)
    if silver is None:
        silver_view = lake.silver.view([day])
        _publish(
            lake,
            silver_view.read(dataset),
            [day],
            tables,
            progress,
            _releases(silver_view, dataset),
        )
    elif filter_snapshot(silver, day).isEmpty():
        raise NoSnapshotError(f"The given Silver table has no snapshot for {day}")
    else:
        _publish(lake, filter_snapshot(silver, day), [day], tables, progress)


def backfill_gold(
    lake: Lake, silver: DataFrame | None = None, tables: Sequence[str] = GOLD_TABLES
) -> None:
    """Rebuild Gold for every Silver snapshot, each with its own surrogate keys.

    Snapshots with the same schema are built together, so the number of jobs does not grow with the history.
    """
    if silver is not None:
        _publish(lake, silver, list_table_dates(silver), tables)
        return
    silver_view = lake.silver.view()
    batches = silver_view.read_by_schema(DATASET)
    for _, df in batches:
        _require_inputs(df, tables)
    for dates, df in batches:
        _publish(lake, df, dates, tables, sources=_releases(silver_view, DATASET))


def publish_from_silver(lake: Lake, dates: Sequence[date]) -> dict[date, QualityError]:
    """Build Gold for the given Silver snapshots that have the required columns; return errors by date for the rest."""
    silver_view = lake.silver.view(dates)
    failures = {}

    def publish_batch(batch: tuple[list[date], DataFrame]) -> None:
        batch_dates, df = batch
        try:
            _publish(
                lake,
                df,
                batch_dates,
                GOLD_TABLES,
                sources=_releases(silver_view, DATASET),
            )
        except QualityError as failure:
            failures.update(dict.fromkeys(batch_dates, failure))

    run_concurrently(lake.spark, publish_batch, silver_view.read_by_schema(DATASET))
    return failures


def _publish(
    lake: Lake,
    silver: DataFrame,
    dates: Sequence[date],
    tables: Sequence[str],
    progress: ProgressCallback | None = None,
    sources: Mapping[date, str] | None = None,
) -> None:
    # Surrogate keys are only valid with their own dimension, so always rewrite it and every existing dependent table.
    # A dependent table added by a concurrent run is unpublished, as is the lineage, which is not built from Silver.
    existing_tables = [
        table for table in lake.gold.view(dates).tables() if table in REQUIRED_MEASURES
    ]
    tables = list(dict.fromkeys([DIM_COUNTRY, *tables, *existing_tables]))
    _require_inputs(silver, tables)
    with lake.gold.release(
        dates, sources, replaces=[*REQUIRED_MEASURES, LINEAGE]
    ) as release:

        def write_table(table: str, df: DataFrame) -> None:
            release.write(
                table, df, partition_by=["year"] if table == FACT_EMISSIONS else []
            )
            if progress:
                progress(table, dates)

        write_table(DIM_COUNTRY, build_dimension(silver, STAR))
        dimension = release.read(DIM_COUNTRY)
        with _shared_totals(silver, dimension, tables) as totals:
            builders = _get_table_builders(silver, dimension, totals)
            run_concurrently(
                lake.spark,
                lambda table: write_table(table, builders[table]()),
                tables[1:],
            )


def _shared_totals(
    silver: DataFrame, dimension: DataFrame, tables: Sequence[str]
) -> AbstractContextManager[DataFrame | None]:
    """Compute the totals for all aggregate tables in one pass over Silver, aggregating before the key lookup."""
    aggregate_tables = [table for table in tables if REQUIRED_MEASURES[table]]
    totals = (
        build_fact_from_totals(metrics.entity_totals(silver, STAR), dimension, STAR)
        if aggregate_tables
        else None
    )
    return staged(totals) if len(aggregate_tables) > 1 else nullcontext(totals)


def _get_table_builders(
    silver: DataFrame, dimension: DataFrame, totals: DataFrame | None
) -> dict[str, Callable[[], DataFrame]]:
    with_iso_code_df = silver.filter(F.col("iso_code").isNotNull())
    return {
        FACT_EMISSIONS: lambda: build_fact(silver, dimension, STAR),
        MEASURES_LONG: lambda: build_fact_from_totals(
            metrics.unpivot_measures(with_iso_code_df, STAR, COUNTRY_WIDE_MEASURES),
            dimension,
            STAR,
        ),
        GLOBAL_BY_YEAR: lambda: metrics.period_summary(totals, STAR).orderBy(
            SNAPSHOT, "year"
        ),
        TOP_EMITTERS: lambda: metrics.top_entities(totals, STAR).orderBy(
            SNAPSHOT, "year", "rank", "country_sk"
        ),
        PER_CAPITA: lambda: metrics.per_capita(totals, STAR).orderBy(
            SNAPSHOT, "year", "country_sk"
        ),
        RANKING: lambda: metrics.rank_entities(totals, STAR),
    }


def _releases(silver: SnapshotView, dataset: str) -> dict[date, str]:
    return {day: silver.release_id(dataset, day) for day in silver.dates(dataset)}


def _require_inputs(silver: DataFrame, tables: Sequence[str]) -> None:
    measures = (name for table in tables for name in REQUIRED_MEASURES[table])
    require_columns(silver, STAR.natural_key, *STAR.attributes, STAR.period, *measures)
