"""Reports on the state of multiple lakes, derived from an object storage listing.

A listing has one row per object: ``lake_id``, ``container``, ``object_path``, ``size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.paths import first_segment, label_date, snapshot_labels
from emberlake.model import DATASET, GOLD_TABLES, SNAPSHOT
from emberlake.operators.joins import join_skewed, with_group_aggregates
from emberlake.operators.ordering import add_running_max
from emberlake.sources.scratch import materialize, stage


def list_snapshots(objects: DataFrame) -> DataFrame:
    """List each dataset's snapshot labels with their sizes, flagging valid dates and the maximum label."""
    path = F.col("object_path")
    dataset_keys = ["lake_id", "container", "dataset"]
    labelled = objects.withColumns(
        {
            "dataset": first_segment(path),
            "snapshot_label": F.explode(snapshot_labels(path)),
        }
    )
    snapshot_sizes = labelled.groupBy(*dataset_keys, "snapshot_label").agg(
        F.count("*").alias("object_count"), F.sum("size_bytes").alias("total_bytes")
    )
    return with_group_aggregates(
        materialize(snapshot_sizes), dataset_keys, greatest=F.max("snapshot_label")
    ).select(
        *snapshot_sizes.columns,
        label_date(F.col("snapshot_label")).isNotNull().alias("is_date"),
        (F.col("snapshot_label") == F.col("greatest")).alias("is_latest"),
    )


def resolve_requests(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve each Silver job request to its Bronze snapshot as of the request time, or report why it failed.

    The ``outcome`` is 'latest', 'requested', 'not_found' or 'no_snapshots'. Requests and snapshot first-seen times
    are unioned into one timeline per dataset to avoid joining each request to every snapshot in its lake.
    """
    dataset_keys = ["lake_id", "dataset"]
    max_depth = requests.agg(F.max(F.size(F.split("dataset", "/")))).first()[0] or 1
    first_seen = stage(_first_seen_times(objects, max_depth))
    request_events = requests.select(
        *dataset_keys,
        F.col("requested_at").alias("time"),
        "request_id",
        "requested_date",
    )
    timeline = add_running_max(
        request_events.unionByName(first_seen, allowMissingColumns=True),
        within=dataset_keys,
        order_by=["time", F.asc_nulls_first("request_id")],
        value="label",
        name="latest",
    )
    availability = first_seen.withColumnsRenamed(
        {"label": "requested_date", "time": "available_from"}
    )
    requested_date = F.nullif("requested_date", F.lit(""))
    requests_as_of = timeline.filter(F.col("request_id").isNotNull())
    dated_requests = join_skewed(
        requests_as_of.filter(requested_date.isNotNull()),
        availability,
        [*dataset_keys, "requested_date"],
        "left",
    )
    resolved = dated_requests.unionByName(
        requests_as_of.filter(requested_date.isNull()), allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("latest").isNull(), "no_snapshots")
        .when(requested_date.isNull(), "latest")
        .when(F.col("available_from") <= F.col("time"), "requested")
        .otherwise("not_found")
    )
    label = F.when(F.col("latest").isNotNull(), F.coalesce(requested_date, "latest"))
    return resolved.select(
        "request_id", label.alias("snapshot_label"), outcome.alias("outcome")
    )


def find_pending_jobs(objects: DataFrame) -> DataFrame:
    """Return the ``next_job`` for each landed snapshot and the ``reason``: 'unfinished' or 'stale' output.

    A table is complete once its ``_SUCCESS`` marker is written, and stale if the marker predates its input.
    """
    return _snapshot_states(objects).drop("total_bytes")


def plan_retention(objects: DataFrame, keep_latest: int = 3) -> DataFrame:
    """Return a retention ``decision`` for each landed snapshot, with its ``total_bytes`` across all three layers.

    Every snapshot is a full copy, so a lake grows with each run. A snapshot is 'pending' while a job still has to
    read it. Of a lake's fully built snapshots, the newest ``keep_latest`` ('latest') and the last of each month
    ('month_end') are retained; the rest are marked 'expire'. This function does not delete anything.
    """
    is_built = F.col("next_job") == "none"
    # Each window partition has at most one row per calendar day.
    recency_window = Window.partitionBy("lake_id", is_built).orderBy(F.desc(SNAPSHOT))
    month = F.trunc(SNAPSHOT, "month")
    decision = (
        F.when(~is_built, "pending")
        .when(F.row_number().over(recency_window) <= keep_latest, "latest")
        .when(F.lag(month).over(recency_window) == month, "expire")
        .otherwise("month_end")
    )
    return _snapshot_states(objects).select(
        "lake_id", SNAPSHOT, "total_bytes", decision.alias("decision")
    )


def _snapshot_states(objects: DataFrame) -> DataFrame:
    parts = F.split("object_path", "/", 3)
    snapshot_objects = objects.filter(
        F.col("object_path").rlike(f"^[^/]*/{SNAPSHOT}=[^/]*/")
    ).withColumns(
        {
            "name": F.get(parts, 0),
            SNAPSHOT: label_date(F.substr(F.get(parts, 1), F.lit(len(SNAPSHOT) + 2))),
            "is_marker": F.get(parts, 2) == "_SUCCESS",
        }
    )

    def get_modified_at(
        container: str, names: tuple[str, ...], condition: Column
    ) -> Column:
        return F.when(
            (F.col("container") == container) & F.col("name").isin(*names) & condition,
            F.col("modified_at"),
        )

    gold_completed_at = get_modified_at("gold", GOLD_TABLES, F.col("is_marker"))
    layer_times = snapshot_objects.groupBy("lake_id", SNAPSHOT).agg(
        F.max(get_modified_at("bronze", (DATASET,), F.col("size_bytes") > 0)).alias(
            "landed"
        ),
        F.max(get_modified_at("silver", (DATASET,), F.col("is_marker"))).alias(
            "silver"
        ),
        F.when(
            F.count(gold_completed_at) == len(GOLD_TABLES), F.min(gold_completed_at)
        ).alias("gold"),
        F.sum(
            F.when(F.col("name").isin(DATASET, *GOLD_TABLES), F.col("size_bytes"))
        ).alias("total_bytes"),
    )

    def get_pending_reason(output: str, source: str) -> Column:
        return F.when(F.col(output).isNull(), "unfinished").when(
            F.col(output) < F.col(source), "stale"
        )

    silver_reason = get_pending_reason("silver", "landed")
    gold_reason = get_pending_reason("gold", "silver")
    next_job = (
        F.when(silver_reason.isNotNull(), "silver")
        .when(gold_reason.isNotNull(), "gold")
        .otherwise("none")
    )
    return layer_times.na.drop(subset=[SNAPSHOT, "landed"]).select(
        "lake_id",
        SNAPSHOT,
        next_job.alias("next_job"),
        F.coalesce(silver_reason, gold_reason).alias("reason"),
        "total_bytes",
    )


def _first_seen_times(objects: DataFrame, max_depth: int) -> DataFrame:
    """Return when each snapshot label first appeared in Bronze, per dataset prefix of up to ``max_depth`` segments."""
    path = F.col("object_path")
    depths = F.sequence(F.lit(1), F.least(F.size(F.split(path, "/")), F.lit(max_depth)))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )
    return (
        objects.filter(F.col("container") == "bronze")
        .withColumn("dataset", F.explode(prefixes))
        .filter(F.col("dataset") != path)
        .withColumn("label", F.explode(snapshot_labels(path, skip_first_segment=False)))
        .groupBy("lake_id", "dataset", "label")
        .agg(F.min("modified_at").alias("time"))
    )
