"""Data quality reports that count every violation in every snapshot, unlike the fail-fast quality gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from emberlake.functions.cells import text
from emberlake.functions.numeric import total, nan_to_null
from emberlake.model import SNAPSHOT
from emberlake.operators.cleaning import with_optional_text
from emberlake.operators.quality import (
    Rule,
    has_columns,
    in_range,
    not_null,
    quality_report,
    rule_results,
)
from emberlake.plans import gate
from emberlake.sources.parquet import create_empty_df

_RULES_REPORT = "snapshot_date date, rule_id bigint, violations bigint, outcome string, first_failure boolean"


def quality_gate_report(raw: DataFrame, current_year: int | None = None) -> DataFrame:
    """Count violations of each Silver quality rule per snapshot and ``stage`` ('raw' or 'cleaned')."""
    stages = F.create_map(
        F.lit("raw"),
        rule_results(gate.table_rules(current_year)),
        F.lit("cleaned"),
        rule_results(gate.table_rules(current_year, where=gate.has_required_fields())),
    )
    by_snapshot = (
        gate.parse_checked_columns(raw).groupBy(SNAPSHOT).agg(stages.alias("stages"))
    )
    by_stage = by_snapshot.select(
        SNAPSHOT, F.explode("stages").alias("stage", "results")
    )
    return by_stage.select(SNAPSHOT, "stage", F.inline("results"))


def configured_rules_report(silver: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Evaluate a table of column rules against all snapshots in one pass, flagging each snapshot's first failure.

    A rule has a ``rule_id``, a ``rule_kind`` ('required', 'not_null' or 'range') and a ``column_name``; range rules
    also have ``min_value`` and ``max_value``. Inapplicable rules are reported as 'skipped'. Rules are hand-written
    configuration that does not grow with the data, so they are compiled into the query plan.
    """
    rules = [
        _compile_rule(rule_config, silver)
        for rule_config in nan_to_null(rule_table).collect()
    ]
    if not rules:
        return create_empty_df(silver.sparkSession, _RULES_REPORT)
    report = quality_report(silver, rules, by=[SNAPSHOT]).withColumn(
        "rule_id", F.col("rule").cast("bigint")
    )
    outcome = (
        F.when(F.col("passed"), "passed")
        .when(~F.col("passed"), "failed")
        .otherwise("skipped")
    )
    first_failed_id = F.min(F.when(~F.col("passed"), F.col("rule_id"))).over(
        Window.partitionBy(SNAPSHOT)
    )
    is_first = F.col("rule_id").eqNullSafe(first_failed_id)
    return report.select(
        SNAPSHOT,
        "rule_id",
        "violations",
        outcome.alias("outcome"),
        is_first.alias("first_failure"),
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Reconcile row counts and emissions per snapshot across the raw data, Silver and the fact table.

    The fact table is not built. Its key lookup is simulated by counting each ISO code's rows once per dimension member.
    """
    is_valid = F.col("kept")
    code = text("iso_code").alias("iso_code")
    continent = text("continent")
    members = (
        gate.parse_checked_columns(with_optional_text(raw, "continent"))
        .groupBy(
            SNAPSHOT,
            gate.has_required_fields().alias("kept"),
            code,
            "country",
            continent,
        )
        .agg(F.count("*").alias("rows"), F.sum("co2").alias("co2"))
    )
    fan_out = F.when(F.col("iso_code").isNull(), 1).otherwise(F.count("*"))
    code_stats = members.groupBy(SNAPSHOT, "kept", "iso_code").agg(
        F.sum("rows").alias("rows"), F.sum("co2").alias("co2"), fan_out.alias("copies")
    )

    def count_rows(condition: Column, multiplier: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("rows") * multiplier).otherwise(0))

    return code_stats.groupBy(SNAPSHOT).agg(
        F.sum("rows").alias("raw_rows"),
        count_rows(is_valid).alias("silver_rows"),
        count_rows(is_valid & F.col("iso_code").isNull()).alias("unkeyed_rows"),
        count_rows(is_valid, multiplier=F.col("copies")).alias("fact_rows"),
        total("co2").alias("raw_co2"),
        total(F.when(is_valid, F.col("co2"))).alias("silver_co2"),
        total(F.when(is_valid, F.col("co2") * F.col("copies"))).alias("fact_co2"),
    )


def _compile_rule(rule_config: Row, silver: DataFrame) -> Rule:
    kind = rule_config.rule_kind
    name = rule_config.column_name
    data_type = silver.schema[name].dataType if name in silver.columns else None
    if kind == "required":
        rule = has_columns(silver, name)
    elif kind == "not_null" and data_type is not None:
        rule = not_null(name)
    elif kind == "range" and isinstance(data_type, NumericType):
        rule = in_range(name, rule_config.min_value, rule_config.max_value)
    else:
        rule = Rule(
            "skipped",
            F.lit(None).cast("bigint"),
            "the rule does not apply",
            F.lit(False),
        )
    return rule.named(str(rule_config.rule_id))
