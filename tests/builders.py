"""Test data builders and Spark inspection helpers. All countries and values in the tests are synthetic."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake import Lake

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)

SILVER_SCHEMA = (
    "country string, year bigint, iso_code string, population double, co2 double"
)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def local(location: object) -> Path:
    """Return the local path of a lake folder."""
    return Path(str(location).removeprefix("file:"))


def write_bronze_snapshot(lake: Lake, snapshot_date: date, *csv_contents: str) -> None:
    """Write CSV files to a Bronze snapshot of the emissions dataset."""
    folder = local(lake.bronze.root) / "emissions" / f"snapshot_date={snapshot_date}"
    folder.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(csv_contents):
        (folder / f"{index}.csv").write_bytes(content.encode())


def get_file_mtimes(location: object) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in local(location).rglob("*")
        if path.is_file()
    }


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def shuffled_rows(df: DataFrame) -> float:
    """Return the total row count across shuffle stages, each reported to three significant digits."""
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_executed_plan(df)
            ),
        )
    )
