"""Top-N emitter ranking, updated incrementally from the corrections feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import measure, total
from emberlake.operators.metrics import TOP_RANKS
from emberlake.operators.ordering import top_n_per_group
from emberlake.plans.corrections import (
    KEY,
    LATEST_CORRECTIONS_SCHEMA,
    apply_corrections,
    get_latest_corrections,
)
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.sources.scratch import materialize, staged
from emberlake.streaming.job import StreamJob

_INITIAL_BATCH_ID = -1


class TopEmitters(StreamJob):
    """Maintains the top ``n`` ranks per year as corrections update the totals of a Silver snapshot.

    Each batch is merged into a shortlist of the top ``n + reserve`` ranks, so its cost does not depend on the size of
    the snapshot. A year is recomputed from all its totals only when deletes and downward corrections leave its
    shortlist with fewer than ``n`` ranks.
    """

    def __init__(
        self,
        folder: Folder,
        current_year: int | None = None,
        n: int = TOP_RANKS,
        reserve: int = 40,
    ):
        super().__init__(folder)
        self._current_year = current_year
        self._n = n
        self._reserve = reserve
        self.ranking = BatchTable(
            folder / "ranking",
            "year bigint, iso_code string, total_co2 double, rank bigint",
        )
        self._shortlist = BatchTable(
            folder / "shortlist",
            "iso_code string, year bigint, co2 double, rank bigint",
        )
        self._start = BatchTable(
            folder / "starting_totals", "iso_code string, year bigint, co2 double"
        )
        self._received = BatchTable(folder / "corrections", LATEST_CORRECTIONS_SCHEMA)

    def begin_with(self, snapshot_df: DataFrame) -> None:
        """Store and rank the snapshot's totals, unless the job is already initialized."""
        if not self.ranking.exists():
            with_code_df = snapshot_df.filter(F.col("iso_code").isNotNull())
            totals_df = with_code_df.groupBy(*KEY).agg(
                total(measure("co2")).alias("co2")
            )
            self._start.replace(
                _INITIAL_BATCH_ID, totals_df.sortWithinPartitions("year")
            )
            self._rank(_INITIAL_BATCH_ID, self._start.read())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_corrections(stream_df, self._current_year).na.fill(
            0.0, ["co2"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, self.spark) as changes_df:
            self._received.append(batch_id, changes_df.sortWithinPartitions("year"))
            self._rank(
                batch_id,
                self._contenders(
                    self._shortlist.read(batch_id).drop("rank"), changes_df
                ),
            )

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _contenders(self, shortlist_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        candidates_df = _apply_shortlist_corrections(shortlist_df, changes_df)
        counts_df = candidates_df.groupBy("year").agg(
            F.count_distinct("co2").alias("ranks")
        )
        underfilled_df = (
            changes_df.select("year")
            .distinct()
            .join(counts_df.filter(F.col("ranks") >= self._n), "year", "left_anti")
        )
        years_to_recompute = [row.year for row in underfilled_df.collect()]
        if not years_to_recompute:
            return candidates_df
        needs_recompute = F.col("year").isin(years_to_recompute)
        return candidates_df.filter(~needs_recompute).unionByName(
            self._all_totals(needs_recompute)
        )

    def _all_totals(self, year_filter: Column) -> DataFrame:
        latest_df = materialize(
            get_latest_corrections(
                self._received.read().filter(year_filter), self._current_year
            )
        )
        return apply_corrections(self._start.read().filter(year_filter), latest_df)

    def _rank(self, batch_id: int, candidates_df: DataFrame) -> None:
        self._shortlist.replace(
            batch_id,
            top_n_per_group(candidates_df, ["year"], "co2", self._n + self._reserve),
        )
        top_n_df = self._shortlist.read().filter(F.col("rank") <= self._n)
        self.ranking.replace(batch_id, top_n_df.withColumnRenamed("co2", "total_co2"))


def _apply_shortlist_corrections(
    shortlist_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Apply corrections and drop rows below their year's previous minimum, as unlisted codes could outrank them."""
    # One row per year, so small enough to broadcast.
    thresholds_df = F.broadcast(
        shortlist_df.groupBy("year").agg(F.min("co2").alias("floor"))
    )
    corrected_df = apply_corrections(shortlist_df, changes_df).join(
        thresholds_df, "year"
    )
    return corrected_df.filter(F.col("co2") >= F.col("floor")).drop("floor")
