"""Row-level lineage from each fact row back to its Bronze source record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.model import (
    DATASET,
    DIM_COUNTRY,
    EMISSIONS_BY_SNAPSHOT,
    FACT_EMISSIONS,
    SNAPSHOT,
)
from emberlake.operators.joins import join_skewed
from emberlake.operators.ordering import add_running_sum
from emberlake.operators.star import lookup_surrogate_key
from emberlake.plans.bronze import download_sort_key, successful_downloads
from emberlake.plans.gold import LINEAGE
from emberlake.plans.silver import clean
from emberlake.sources import csv_text
from emberlake.sources.lake import Lake
from emberlake.sources.scratch import staged

_FILE_KEY = [SNAPSHOT, "file_name"]
_LINEAGE_COLUMNS = ["country", "year", "iso_code", "co2"]


def publish_lineage(lake: Lake, downloads: DataFrame) -> None:
    """Publish the Gold table ``fact_lineage`` for every date with both Bronze files and a fact table built from them.

    It holds the key, year and ``co2`` of each fact row, with the download's ``file_id``, the ``file_name`` and the
    ``record_number`` in that file (1-based, excluding the header). Rerunning Gold for a date unpublishes its lineage.
    """
    gold_view = lake.gold.view(lake.bronze.dates(DATASET))
    if not (dates := gold_view.dates(FACT_EMISSIONS)):
        return
    records = csv_text.parse_stored_records(
        lake.bronze.read(DATASET, dates), _LINEAGE_COLUMNS
    )
    projected_df = records.select(
        *_FILE_KEY, "position", *_LINEAGE_COLUMNS, F.lit(1).alias("one")
    )
    numbered_df = add_running_sum(
        projected_df, _FILE_KEY, ["position"], "one", "record_number"
    )
    cleaned_df = clean(
        numbered_df.select(
            SNAPSHOT,
            F.struct("file_name", "record_number").alias("source"),
            *_LINEAGE_COLUMNS,
        )
    )
    keyed_df = lookup_surrogate_key(
        cleaned_df, gold_view.read(DIM_COUNTRY), EMISSIONS_BY_SNAPSHOT
    ).select("*", "source.*")

    dataset_downloads = successful_downloads(downloads).filter(
        F.col("dataset") == DATASET
    )
    latest_file_ids = dataset_downloads.groupBy(*_FILE_KEY).agg(
        F.max(download_sort_key())["file_id"].alias("file_id")
    )
    source_releases = {day: gold_view.release_id(FACT_EMISSIONS, day) for day in dates}
    with staged(latest_file_ids) as file_ids, lake.gold.release(
        dates, source_releases
    ) as release:
        lineage_df = join_skewed(keyed_df, file_ids, _FILE_KEY, "left")
        release.write(
            LINEAGE,
            lineage_df.select(
                SNAPSHOT, "country_sk", "year", "co2", "file_id", "source.*"
            ),
        )
