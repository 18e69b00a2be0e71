"""Approximate aggregations using bounded-size sketches, which avoid shuffling the ISO codes themselves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions.numeric import decade, measure
from emberlake.model import SNAPSHOT

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def yearly_code_sketches(silver_df: DataFrame) -> DataFrame:
    """Count rows with an ISO code and emissions per snapshot and year, and build a HyperLogLog sketch of the codes."""
    reported = silver_df.filter(
        F.col("iso_code").isNotNull() & measure("co2").isNotNull()
    )
    # Hash the codes first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("iso_code"), SKETCH_PRECISION)
    return reported.groupBy(SNAPSHOT, "year").agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_code_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`yearly_code_sketches` into distinct count estimates per ``level``: 'year', 'decade' and 'all'."""
    periods = {
        "year": F.col("year"),
        "decade": decade(F.col("year")),
        "all": F.lit(None).cast("bigint"),
    }
    levels = [
        F.struct(F.lit(level).alias("level"), period.alias("period"))
        for level, period in periods.items()
    ]
    merged = F.hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on input order. Union it with itself to make it order-independent.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return (
        sketches.select("*", F.inline(F.array(*levels)))
        .groupBy(SNAPSHOT, "level", "period")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("code_estimate"))
    )


def find_frequent_codes(silver_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter ISO codes in each snapshot, ignoring rows with a null code.

    Returns every code with at least ``min_share`` of the rows, and none with less than half that share. The error of
    a frequent-items sketch with m counters is at most 3.5/m of the row count, here under a tenth of ``min_share``.
    """
    top_k = F.call_function(
        "approx_top_k",
        "iso_code",
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(40 / min_share)),
    )
    snapshot_stats = (
        silver_df.filter(F.col("iso_code").isNotNull())
        .groupBy(SNAPSHOT)
        .agg(F.count("*").alias("coded_rows"), top_k.alias("leaders"))
    )
    candidates = snapshot_stats.select(
        "*", F.inline("leaders").alias("iso_code", "row_estimate")
    )
    heavy_hitters = candidates.filter(
        F.col("row_estimate") >= 0.75 * min_share * F.col("coded_rows")
    )
    return heavy_hitters.select(SNAPSHOT, "iso_code", "coded_rows", "row_estimate")
