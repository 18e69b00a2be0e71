"""Entity resolution for country names and ISO codes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.model import SNAPSHOT
from emberlake.operators.graph import connected_components
from emberlake.operators.joins import join_null_safe, with_group_aggregates
from emberlake.sources.scratch import materialize


def propose_codes(silver: DataFrame) -> DataFrame:
    """Propose an ISO code for each country name missing one, if the name maps to exactly one code in the snapshot.

    Matching ignores leading and trailing spaces, case and Unicode composition.
    """
    spellings = silver.groupBy(SNAPSHOT, "country", "iso_code").agg(
        F.count("*").alias("row_count")
    )
    names = materialize(spellings.withColumn("name", _name_match_key(F.col("country"))))
    candidates = names.groupBy(SNAPSHOT, "name").agg(
        F.count_distinct("iso_code").alias("candidate_count"),
        F.min("iso_code").alias("candidate"),
    )
    matched = join_null_safe(
        names.where(F.col("iso_code").isNull()), candidates, [SNAPSHOT, "name"]
    )
    proposed_code = F.when(F.col("candidate_count") == 1, F.col("candidate"))
    return matched.select(
        SNAPSHOT,
        "country",
        "row_count",
        "candidate_count",
        proposed_code.alias("proposed_code"),
    )


def resolve_identities(silver: DataFrame) -> DataFrame:
    """Group ISO codes linked by shared names into connected components, each identified by its minimum code."""
    code_names = materialize(
        silver.where(F.col("iso_code").isNotNull())
        .select("iso_code", "country")
        .distinct()
    )
    # Linking each code to the minimum code for its name yields the same components as linking every pair.
    edges = with_group_aggregates(code_names, ["country"], target=F.min("iso_code"))
    components = connected_components(
        edges.select(F.col("iso_code").alias("source"), "target")
    )
    resolved = code_names.join(
        components, F.col("iso_code") == F.col("node"), "left"
    ).select(
        "iso_code",
        "country",
        F.coalesce("component", "iso_code").alias("identity_code"),
    )
    component_sizes = resolved.groupBy("identity_code").agg(
        F.count_distinct("iso_code").alias("code_count"),
        F.count_distinct("country").alias("name_count"),
    )
    return join_null_safe(
        resolved.select("iso_code", "identity_code").distinct(),
        component_sizes,
        ["identity_code"],
    )


def _name_match_key(name: Column) -> Column:
    # Spark has no built-in Unicode normalization. The UDF only runs on distinct spellings, not on every input row.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return normalize_names(F.trim(name))
