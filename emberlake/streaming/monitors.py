"""Running metrics for snapshots that are still being ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import measure, safe_divide
from emberlake.model import SNAPSHOT
from emberlake.operators.quality import first_failure
from emberlake.plans import gate
from emberlake.sources.batch_table import BatchTable
from emberlake.sources.folder import Folder
from emberlake.streaming.job import StreamJob, increment_counters, deduplicate_stream


class QualityMonitor(StreamJob):
    """Counts quality gate violations in a stream of raw records to detect a failing snapshot before it is complete."""

    # State and output are one row per snapshot date.
    output_mode = "complete"

    def __init__(self, folder: Folder, current_year: int | None = None):
        super().__init__(folder)
        self._current_year = current_year
        self.counters = BatchTable(
            folder / "counters",
            "snapshot_date date, rows_seen bigint, rows_kept bigint, fractional_years bigint, "
            "years_out_of_range bigint, bad_co2 bigint, would_pass boolean",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rules = gate.raw_rules(self._current_year)
        violations = {rule.name: rule.violations for rule in rules}
        return (
            gate.parse_checked_columns(stream_df)
            .groupBy(SNAPSHOT)
            .agg(
                F.count("*").alias("rows_seen"),
                F.count_if(gate.has_required_fields()).alias("rows_kept"),
                violations["fractional_year"].alias("fractional_years"),
                violations["year_range"].alias("years_out_of_range"),
                (violations["text_co2"] + violations["negative_co2"]).alias("bad_co2"),
                first_failure(rules).isNull().alias("would_pass"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counters.replace(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.counters.read()


class YearlyTotals(StreamJob):
    """Maintains total and mean CO2 and an exact distinct ISO code count per snapshot and year from a Silver stream.

    State is one small entry per code and year, distributed across all tasks, rather than one growing set per year.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.sums = BatchTable(
            folder / "yearly_sums",
            "snapshot_date date, year bigint, row_count bigint, total_co2 double, co2_count bigint, code_count bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        co2 = measure("co2")
        rows = stream_df.select(
            SNAPSHOT,
            "year",
            F.lit(1).alias("row_count"),
            co2.alias("total_co2"),
            co2.isNotNull().cast("int").alias("co2_count"),
        )
        codes = deduplicate_stream(
            stream_df.filter(F.col("iso_code").isNotNull()).select(
                SNAPSHOT, "year", "iso_code"
            )
        )
        return rows.unionByName(
            codes.select(SNAPSHOT, "year", F.lit(1).alias("code_count")),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increment_counters(self.sums, batch_id, batch_df, keys=[SNAPSHOT, "year"])

    def result(self) -> DataFrame:
        avg_co2 = safe_divide("total_co2", "co2_count").alias("avg_co2")
        return self.sums.read().select(
            SNAPSHOT, "year", "row_count", "total_co2", avg_co2, "code_count"
        )
