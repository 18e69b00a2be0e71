"""Streaming jobs must match the batch results despite out-of-order micro-batches and a mid-stream crash."""

from __future__ import annotations

from datetime import datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberlake import backfill_gold
from emberlake.model import GLOBAL_BY_YEAR
from emberlake.queries import gold, inputs, streams_sql
from emberlake.queries.inputs_sql import PARSED_RECORDS
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.sources.tables import STREAM_SCHEMAS, stream_table
from emberlake.streaming.corrections import (
    LatestCorrectedMeasures,
    DailyCorrectionCounts,
    KeyedChangeLog,
)
from emberlake.streaming.files import FilesToSilver
from emberlake.streaming.monitors import QualityMonitor, YearlyTotals
from emberlake.streaming.ranking import TopEmitters
from tests.builders import create_df
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream a table to a job in three micro-batches, crashing after the second is written but before its checkpoint."""

    def run_job(make_job, table_name):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        batch_size = len(table) // 3 + 1
        input_dir.mkdir()
        stream = stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
        for file_index in (0, 1):
            pq.write_table(
                table.slice(file_index * batch_size, batch_size),
                input_dir / f"{file_index}.parquet",
            )

        failing_job = make_job(Folder(spark, tmp_path / "job"))
        original_apply = failing_job.apply

        def apply_and_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("planned crash")

        failing_job.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="planned crash"):
            failing_job.catch_up(stream)

        pq.write_table(table.slice(2 * batch_size), input_dir / "2.parquet")
        restarted_job = make_job(Folder(spark, tmp_path / "job"))
        restarted_job.catch_up(stream)
        return restarted_job

    return run_job


def test_quality_monitor(feed, awkward_dir):
    job = feed(lambda folder: QualityMonitor(folder, 2025), "raw_emissions")
    assert_matches_sql(job.result(), streams_sql.STREAM_QUALITY_MONITOR, awkward_dir)


def test_yearly_totals(feed, awkward_dir):
    assert_matches_sql(
        feed(YearlyTotals, "emissions_panel").result(),
        streams_sql.STREAM_YEARLY_TOTALS,
        awkward_dir,
    )


def test_latest_corrected_measures(feed, awkward_dir):
    job = feed(
        lambda folder: LatestCorrectedMeasures(folder, 2025), "emission_corrections"
    )
    assert_matches_sql(job.result(), streams_sql.STREAM_CORRECTIONS_UPSERT, awkward_dir)


def test_top_emitters(spark, feed, awkward_dir):
    def make_job(folder):
        job = TopEmitters(folder, 2025)
        job.begin_with(inputs.read_latest_silver(spark, awkward_dir))
        return job

    assert_matches_sql(
        feed(make_job, "emission_corrections").result(),
        streams_sql.STREAM_TOP_EMITTERS,
        awkward_dir,
    )


def test_top_emitters_with_exhausted_reserve(spark, feed, awkward_dir):
    def make_job(folder):
        job = TopEmitters(folder, 2025, n=3, reserve=1)
        job.begin_with(inputs.read_latest_silver(spark, awkward_dir))
        return job

    top_three_sql = f"SELECT * FROM ({streams_sql.STREAM_TOP_EMITTERS}) WHERE rank <= 3"
    assert_matches_sql(
        feed(make_job, "emission_corrections").result(), top_three_sql, awkward_dir
    )


def test_top_emitters_scans_all_totals_only_when_reserve_is_exhausted(spark, tmp_path):
    job = TopEmitters(Folder(spark, tmp_path), 2025, n=2, reserve=1)
    job.begin_with(
        create_df(
            spark,
            "iso_code string, year bigint, co2 double",
            [(str(n), 2020, n) for n in range(1, 6)],
        )
    )

    def apply_correction_batch(batch_id, operation, iso_code, co2):
        issued_at = datetime(2025, 5, 1)
        row = (
            batch_id,
            issued_at,
            issued_at,
            operation,
            "Aland",
            2020,
            iso_code,
            None,
            co2,
        )
        with patch.object(job, "_all_totals", wraps=job._all_totals) as all_totals_spy:
            job.apply(
                job.prepare(
                    create_df(spark, STREAM_SCHEMAS["emission_corrections"], [row])
                ),
                batch_id,
            )
        return all_totals_spy.called, [
            row.iso_code for row in job.result().orderBy("rank").collect()
        ]

    assert apply_correction_batch(0, "upsert", "5", 1.5) == (False, ["4", "3"])
    assert apply_correction_batch(1, "delete", "4", None) == (True, ["3", "2"])
    assert apply_correction_batch(2, "upsert", "1", 9.0) == (False, ["1", "3"])


def test_daily_counts_and_late_corrections(feed, awkward_dir):
    job = feed(DailyCorrectionCounts, "emission_corrections")
    late_sql = "SELECT DISTINCT correction_id FROM emission_corrections WHERE received_at > issued_at + INTERVAL 72 HOUR"
    assert_matches_sql(job.result(), streams_sql.STREAM_CORRECTION_WINDOWS, awkward_dir)
    assert_matches_sql(job.late.read().select("correction_id"), late_sql, awkward_dir)


def test_keyed_change_log(spark, feed, awkward_dir):
    dimension = gold.dim_country(spark, awkward_dir)
    job = feed(lambda folder: KeyedChangeLog(folder, dimension), "emission_corrections")
    assert_matches_sql(job.result(), streams_sql.STREAM_FACT_LOOKUP, awkward_dir)


def test_silver_contains_only_rows_from_current_published_files(
    feed, lake, awkward_dir
):
    job = feed(lambda folder: FilesToSilver(folder, 2025), "source_files")
    silver_df = job.rows.read().select(
        "dataset", "file_id", "country", "year", "co2", "other_cells.note"
    )
    expected_sql = f"""
        WITH {PARSED_RECORDS}
        SELECT dataset, file_id, country, CAST(year AS BIGINT) AS year, co2, note FROM parsed
        WHERE kept
          AND file_id IN (SELECT file_id FROM ({streams_sql.STREAM_FILES_TO_SILVER}) WHERE outcome = 'published')
    """
    assert_matches_sql(job.result(), streams_sql.STREAM_FILES_TO_SILVER, awkward_dir)
    assert_matches_sql(silver_df, expected_sql, awkward_dir)

    backfill_gold(lake, job.snapshots())
    years_sql = (
        f"SELECT DISTINCT year FROM ({expected_sql}) WHERE dataset = 'emissions'"
    )
    assert_matches_sql(
        lake.gold.history(GLOBAL_BY_YEAR).select("year").distinct(),
        years_sql,
        awkward_dir,
    )


def test_redownload_rewrites_only_rows_from_original_batch(spark, tmp_path):
    job = FilesToSilver(Folder(spark, tmp_path), 2025)

    def apply_download_batch(batch_id, **file_ids):
        fetched_at = datetime(2025, 1, 1, batch_id)
        rows = [
            (i, "emissions", name, fetched_at, 200, f"country,year\n{name},2020\n")
            for name, i in file_ids.items()
        ]
        job.apply(
            job.prepare(create_df(spark, STREAM_SCHEMAS["source_files"], rows)),
            batch_id,
        )

    apply_download_batch(0, a=1, b=2)
    apply_download_batch(1, c=3)
    apply_download_batch(2, a=4)
    assert_rows_equal(
        job.rows.read().select("country", "file_id"), [("a", 4), ("b", 2), ("c", 3)]
    )
    (rewritten_dir,) = tmp_path.glob("silver/batch=2_*")
    assert_rows_equal(
        spark.read.parquet(str(rewritten_dir)).select("file_id"), [(2,), (4,)]
    )


def test_replayed_batch_replaces_first_attempt(spark, tmp_path):
    schema = "name string, amount int"
    table = BatchTable(Folder(spark, tmp_path), schema, partition_by=["name"])
    assert not table.exists() and table.read().isEmpty()
    table.append(0, create_df(spark, schema, [("a=1%", 1), ("b", 2)]))
    for _ in range(2):
        table.append(1, create_df(spark, schema, [("b", 3)]))
    replacement = create_df(spark, schema, [("a=1%", 4)])
    table.replace(2, replacement, table.partitions_of(replacement))
    assert_rows_equal(table.read(), [("a=1%", 4), ("b", 2), ("b", 3)])
    assert_rows_equal(table.read(before=1), [("a=1%", 1), ("b", 2)])
    assert len(table.unreferenced()) == 1


def test_small_appends_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path
):
    table = BatchTable(Folder(spark, tmp_path), "number int")
    for batch_id in [*range(16), 15, 16]:
        table.append(batch_id, create_df(spark, "number int", [(batch_id,)]))
    assert_rows_equal(table.read(), [(number,) for number in range(17)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_corrections_write_only_deltas_and_compaction_drops_superseded_rows(
    spark, tmp_path
):
    job = LatestCorrectedMeasures(Folder(spark, tmp_path), 2025, compact_every=3)

    def apply_correction_batch(batch_id, operation, iso_codes):
        issued_at = datetime(2025, 5, 1 + batch_id)
        rows = [
            (
                batch_id,
                issued_at,
                issued_at,
                operation,
                "Aland",
                2020,
                str(code),
                None,
                1.0,
            )
            for code in iso_codes
        ]
        job.apply(
            job.prepare(create_df(spark, STREAM_SCHEMAS["emission_corrections"], rows)),
            batch_id,
        )
        return job.changes.read().count(), job.result().count()

    assert apply_correction_batch(0, "upsert", range(100)) == (100, 100)
    assert apply_correction_batch(1, "upsert", [1]) == (101, 100)
    assert apply_correction_batch(2, "delete", [2]) == (102, 99)
    assert spark.read.parquet(str(tmp_path / "changes/batch=*")).count() == 102
    assert (
        apply_correction_batch(3, "delete", [3])
        == apply_correction_batch(3, "delete", [3])
        == (100, 98)
    )


def test_expire_deletes_own_batch_dirs_and_commits_but_retains_replay_state(
    spark, tmp_path
):
    def open_batch_table():
        return BatchTable(
            Folder(spark, tmp_path), "part int, number int", partition_by=["part"]
        )

    def make_batch_df(number):
        return create_df(spark, "part int, number int", [(1, number)])

    open_batch_table().replace(0, make_batch_df(0))
    table = open_batch_table()
    for batch_id in range(1, 5):
        table.replace(batch_id, make_batch_df(batch_id))
    assert len(table.unreferenced()) == 3
    table.expire(timedelta(0))
    assert sorted(path.name[:7] for path in tmp_path.glob("batch=*")) == [
        "batch=0",
        "batch=3",
        "batch=4",
    ]
    assert len(list(tmp_path.glob("_commits/*.json"))) == 2
    assert (table.read(before=4).first().number, table.read().first().number) == (3, 4)
