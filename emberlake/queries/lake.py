"""End-to-end pipeline runs, and scenarios that demonstrate failure recovery and safe reruns."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.numeric import total
from emberlake.model import (
    DATASET,
    DIM_COUNTRY,
    EMISSIONS_BY_SNAPSHOT,
    FACT_EMISSIONS,
    SNAPSHOT,
    TOP_EMITTERS,
)
from emberlake.operators.star import join_dimension_attributes
from emberlake.plans.corrections import split_by_month
from emberlake.plans.gold import LINEAGE, run_gold
from emberlake.plans.lineage import publish_lineage
from emberlake.plans.medallion import resume_backfill, run_downloads
from emberlake.queries import inputs
from emberlake.queries.inputs import CURRENT_YEAR, MEASURE_TYPES
from emberlake.sources.dates import get_latest_date
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import materialize
from emberlake.sources.snapshots import SnapshotView
from emberlake.streaming.corrections import LatestCorrectedMeasures


class _SimulatedFailure(Exception):
    """Raised to abort a job at a chosen point for fault injection."""


def medallion_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and report the layer reached, failed check and row counts for each snapshot."""
    lake = Lake.fresh(spark)
    outcomes = run_downloads(lake, inputs.read_downloads(spark, data_dir), CURRENT_YEAR)
    report_rows = [
        (day, reached, failure and getattr(failure, "rule", "error"))
        for day, reached, failure in outcomes
    ]
    report = spark.createDataFrame(
        report_rows, "snapshot_date date, reached string, failed_check string"
    )
    for name, layer, table in [
        ("silver_rows", lake.silver, DATASET),
        ("fact_rows", lake.gold, FACT_EMISSIONS),
    ]:
        table_df = layer.view().read(table, or_empty="snapshot_date date")
        report = report.join(
            table_df.groupBy(SNAPSHOT).agg(F.count("*").alias(name)), SNAPSHOT, "left"
        )
    return report.na.fill(0)


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the downloads through Bronze, Silver and Gold, and return the top emitters of each published snapshot."""
    lake = Lake.fresh(spark)
    run_downloads(lake, inputs.read_downloads(spark, data_dir), CURRENT_YEAR)
    gold = lake.gold.view()
    key_schema = "snapshot_date date, country_sk bigint"
    top_emitters = gold.read(
        TOP_EMITTERS,
        or_empty=f"{key_schema}, year bigint, total_co2 double, rank bigint",
    )
    dimension = gold.read(
        DIM_COUNTRY, or_empty=f"{key_schema}, country_id string, country string"
    )
    enriched_df = join_dimension_attributes(
        top_emitters, dimension, EMISSIONS_BY_SNAPSHOT
    )
    return enriched_df.select(
        SNAPSHOT, "year", "country_sk", "country_id", "country", "total_co2", "rank"
    )


def fact_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and trace each fact row back to its source download and Bronze record."""
    lake = Lake.fresh(spark)
    downloads = inputs.read_downloads(spark, data_dir)
    run_downloads(lake, downloads, CURRENT_YEAR)
    publish_lineage(lake, downloads)
    schema = "snapshot_date date, country_sk bigint, year bigint, co2 double"
    return lake.gold.view().read(
        LINEAGE,
        or_empty=f"{schema}, file_id bigint, file_name string, record_number bigint",
    )


def lake_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a backfill between the last snapshot's dimension and fact writes, resume it, and aggregate the facts."""
    lake = Lake.fresh(spark)
    raw = inputs.read_raw_records(spark, data_dir)

    def fail_on_last_snapshot(table: str, dates: Sequence[date]) -> None:
        if table == DIM_COUNTRY and max(lake.silver.dates(DATASET)) in dates:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        resume_backfill(lake, raw, CURRENT_YEAR, fail_on_last_snapshot, MEASURE_TYPES)
    resume_backfill(
        Lake(spark, lake.root, live_readers=False),
        raw,
        CURRENT_YEAR,
        types=MEASURE_TYPES,
    )
    fact = lake.gold.view().read(
        FACT_EMISSIONS, or_empty="snapshot_date date, year bigint, co2 double"
    )
    return fact.groupBy(SNAPSHOT, "year").agg(
        F.count("*").alias("fact_rows"), total("co2").alias("total_co2")
    )


def snapshot_concurrent_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a dashboard query during and after a rerun that replaces the star schema, returning one row per read.

    ``dimension_run`` and ``fact_run`` identify which run's files were read (1 or 2). They always match,
    no fact row is orphaned, and the totals never reflect a partial write.
    """
    lake = Lake.fresh(spark, live_readers=True)
    silver = inputs.silver(spark, data_dir)
    day = get_latest_date(silver)
    tables = [DIM_COUNTRY, FACT_EMISSIONS]
    run_gold(lake, day, silver, tables)
    pre_rerun_view = lake.gold.view([day])
    first_release_id = pre_rerun_view.release_id(FACT_EMISSIONS, day)
    results = []

    def read(stage: str, gold: SnapshotView) -> None:
        results.append(
            materialize(
                _query_dashboard(gold, first_release_id).select(
                    F.lit(stage).alias("moment"), "*"
                )
            )
        )

    run_gold(
        lake,
        day,
        silver,
        tables,
        progress=lambda table, dates: read(f"{table}_rewritten", lake.gold.view(dates)),
    )
    read("published", lake.gold.view([day]))
    read("published_but_opened_earlier", pre_rerun_view)
    return reduce(DataFrame.union, results)


def lake_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files and expire unreferenced output, showing that query results are unchanged.

    The fact table is published, republished, then aborted in a third run; corrections are applied in monthly batches.
    ``unused_folders`` counts folders that no new reader opens. Nothing is deleted at the ``within_grace`` stage.
    """
    lake = Lake.fresh(spark)
    silver = inputs.silver(spark, data_dir)
    day = get_latest_date(silver)
    measures = LatestCorrectedMeasures(lake.root / "figures", CURRENT_YEAR)

    def inject_failure(table: str, dates: Sequence[date]) -> None:
        raise _SimulatedFailure

    for progress in (None, None, inject_failure):
        with suppress(_SimulatedFailure):
            run_gold(lake, day, silver, [FACT_EMISSIONS], progress)
    # Batch by issue month so each batch's latest corrections supersede earlier ones, as in the stateful stream.
    for batch_id, (_, batch) in enumerate(
        split_by_month(inputs.corrections(spark, data_dir), "issued_at")
    ):
        measures.apply(measures.prepare(batch), batch_id)

    def capture_table_stats(stage: str) -> DataFrame:
        tables = {
            FACT_EMISSIONS: (lake.gold.read(FACT_EMISSIONS), lake.gold.unreferenced()),
            "corrected_figures": (measures.result(), measures.changes.unreferenced()),
        }
        table_stats = [
            df.agg(
                F.lit(name),
                F.lit(stage),
                F.count("*"),
                total("co2"),
                F.lit(len(unreferenced)).cast("bigint"),
            )
            for name, (df, unreferenced) in tables.items()
        ]
        stats_df = materialize(reduce(DataFrame.union, table_stats))
        return stats_df.toDF(
            "table_name", "moment", "row_count", "total_co2", "unused_folders"
        )

    results = [capture_table_stats("before")]
    measures.compact()
    for stage, grace_period in {
        "within_grace": timedelta(hours=6),
        "after_grace": timedelta(0),
    }.items():
        lake.gold.expire(grace_period)
        measures.changes.expire(grace_period)
        results.append(capture_table_stats(stage))
    return reduce(DataFrame.union, results)


def _query_dashboard(gold: SnapshotView, first_release_id: str) -> DataFrame:
    run_number = (
        F.when(F.col("_metadata.file_path").contains(first_release_id), 1)
        .otherwise(2)
        .cast("bigint")
    )
    dimension = gold.read(DIM_COUNTRY).select(
        "country_sk", run_number.alias("dimension_run")
    )
    totals = (
        gold.read(FACT_EMISSIONS)
        .groupBy("country_sk", run_number.alias("fact_run"))
        .agg(F.count("*").alias("rows"), F.sum("co2").alias("co2"))
    )
    return totals.join(dimension, "country_sk", "left").agg(
        F.max("dimension_run").alias("dimension_run"),
        F.max("fact_run").alias("fact_run"),
        F.count("dimension_run").alias("member_count"),
        (F.count("country_sk") - F.count("dimension_run")).alias("unmatched_keys"),
        F.sum("rows").alias("fact_rows"),
        total("co2").alias("total_co2"),
    )
