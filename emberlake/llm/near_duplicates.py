"""Near-duplicate detection: SuperMinHash LSH finds candidates, full shingle sets verify them, union-find groups them.

Candidate pairs are never materialized. Exact duplicates collapse into one node. Buckets with the same minimum node form
a group, and a task receives a group's texts as one cell (a unit of work) and returns its spanning forest. A group that
would exceed the cell size or cause a straggler is first salted across several cells, which already connects large
clusters of near duplicates. Any unresolved pairs are then covered exactly, by cells that each pair two blocks of the
group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.names import unique_column_name
from emberlake.llm.set_links import SimilarityConfig
from emberlake.llm.tables import (
    IntermediateTables,
    job_steps,
    bloom_join,
    split_by_bloom_filter,
)
from emberlake.llm.tasks import (
    max_group_load,
    id_sort_key,
    map_groups,
    text_digest,
    text_or_empty,
    with_computed_column,
    with_computed_fields,
)
from emberlake.operators.graph import connected_components
from emberlake.operators.joins import join_skewed, with_group_aggregates
from emberlake.sources.scratch import stage

# Target number of shingles per block of a group. Each text counts as at least 1/2000 of this.
BLOCK_SHINGLES = 500_000
# Minimum texts per block when load balancing, enough for two salting rounds to connect near duplicates.
_LEAST_TEXTS = 32


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum id) and ``kept``.

    Texts that are null or have no words match nothing. Each row is compared on its own full text, even when ids are
    duplicated. ``kept`` is true when the row's id equals the component id, and null ids sort last. Other columns are
    dropped. ``block_shingles`` controls task size and does not affect the result.
    """
    with job_steps(docs.sparkSession) as steps:
        sketches, duplicate_groups = _NearDuplicateSearch(
            steps, similarity, block_shingles
        ).run(docs)
        component_id = F.coalesce("component_id", "doc_id")
        labelled = join_skewed(
            sketches.drop("buckets"), duplicate_groups, ["digest"], "left"
        )
        is_kept = F.col("doc_id").eqNullSafe(component_id)
        return stage(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum id per near-duplicate group and preserving all columns.

    Exact duplicate rows form a group like any other. Rows without words are always kept.
    """
    digest_col = unique_column_name(docs.columns, "digest")
    id_key_col = unique_column_name(docs.columns, "keeper")
    with job_steps(docs.sparkSession) as steps:
        duplicate_groups = stage(
            _NearDuplicateSearch(steps, similarity, BLOCK_SHINGLES)
            .run(docs)[1]
            .withColumnRenamed("digest", digest_col)
        )
    keyed_docs = docs.withColumns(
        {digest_col: text_digest(), id_key_col: id_sort_key("doc_id")}
    )
    ungrouped_docs = bloom_join(
        keyed_docs, duplicate_groups.select(digest_col), [digest_col], "anti"
    )
    canonical_keys = duplicate_groups.filter("leads").select(
        digest_col, id_sort_key("component_id").alias(id_key_col)
    )
    # Deduplicating and joining on the same keys shuffles the texts only once.
    join_keys = [digest_col, id_key_col]
    canonical_docs = (
        split_by_bloom_filter(keyed_docs, canonical_keys, join_keys)[0]
        .dropDuplicates(join_keys)
        .join(canonical_keys, join_keys)
    )
    return ungrouped_docs.unionByName(canonical_docs).drop(digest_col, id_key_col)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    steps: IntermediateTables
    similarity: SimilarityConfig
    block_shingles: int

    def run(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row sketches, and each grouped ``digest`` with its ``component_id`` and canonical flag ``leads``."""
        store, cache = self.steps.store, self.steps.cache
        texts = docs.select(
            "doc_id", text_or_empty().alias("text"), text_digest().alias("digest")
        )
        sketch_schema = "n_shingles bigint, buckets array<bigint>"
        sketches = store(
            with_computed_fields(
                texts, self.similarity.sketch, F.col("text"), sketch_schema
            ).drop("text")
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "buckets"
        )
        nodes = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()))

        members = nodes.select(
            "node", "n_shingles", F.explode("buckets").alias("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("group"), F.count("*").alias("size")
        )
        members = store(
            bloom_join(
                members,
                store(buckets.filter("size > 1").drop("size")),
                ["bucket"],
                "inner",
            )
        )
        components = self._components(
            members, nodes.select("node", "digest"), texts.select("digest", "text")
        )

        duplicates = nodes.join(components, "node", "left").filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        )
        duplicates = duplicates.select(
            "digest", "doc_id", F.coalesce("component", "node").alias("component")
        )
        canonical_digest = F.min_by("digest", F.struct(id_sort_key("doc_id"), "digest"))
        duplicate_groups = with_group_aggregates(
            cache(duplicates),
            ["component"],
            component_id=F.min("doc_id"),
            leader=canonical_digest,
        )
        return sketches, cache(
            duplicate_groups.select(
                "digest", "component_id", F.expr("digest = leader").alias("leads")
            )
        )

    def _components(
        self, members: DataFrame, digests: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has an edge to another."""
        group_members = self.steps.cache(members.drop("bucket").distinct())
        skewed_groups = self._crowded(group_members)
        cell_assignments = self.steps.cache(
            digests.join(self._dealt(group_members, skewed_groups), "node")
        )
        # A single shuffle both deduplicates the texts and joins them to their cells.
        candidates = split_by_bloom_filter(texts, cell_assignments, ["digest"])[
            0
        ].dropDuplicates(["digest"])
        assigned_texts = self.steps.cache(
            candidates.join(cell_assignments, "digest").drop("digest")
        )
        components = connected_components(
            self._confirm(assigned_texts.withColumnRenamed("node", "label"))
        )
        if skewed_groups.isEmpty():
            return components
        skewed_members = join_skewed(members, skewed_groups, ["group"], "semi").join(
            components, "node", "left"
        )
        split_members = self._in_divided_buckets(
            skewed_members.withColumn("label", F.coalesce("component", "node"))
        )
        return (
            components
            if split_members.isEmpty()
            else self._completed(
                components, split_members, assigned_texts.drop("cells")
            )
        )

    def _completed(
        self, components: DataFrame, split_members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the components after adding the edges that salting missed in buckets split across components."""
        nodes = self.steps.cache(split_members.select("node", "n_shingles").distinct())
        candidate_texts = self.steps.cache(bloom_join(texts, nodes, ["node"], "inner"))
        # Shuffling by node balances the tasks, whereas a broadcast join would preserve the bucket skew.
        unresolved = self._in_divided_buckets(
            split_members.join(
                self._hopeless(candidate_texts).hint("merge"), "node", "anti"
            )
        )
        if unresolved.isEmpty():
            return components
        cell_assignments = self._block_pairs(
            self.steps.cache(unresolved.drop("bucket").distinct())
        )
        new_edges = self._confirm(cell_assignments.join(candidate_texts, "node"))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(components))
        )

    def _crowded(self, group_members: DataFrame) -> DataFrame:
        """Return each skewed ``group`` (over one block or the per-task load limit) with its number of ``blocks``."""
        num_blocks = self._blocks(
            F.sum(self._weight()),
            F.count("*"),
            max_group_load(group_members, self._weight()),
        )
        return self.steps.cache(
            group_members.groupBy("group")
            .agg(num_blocks.alias("blocks"))
            .filter("blocks > 1")
        )

    def _dealt(self, group_members: DataFrame, skewed_groups: DataFrame) -> DataFrame:
        """Assign each ``node`` to its ``cells``, at most two per band.

        A group normally maps to one cell. A skewed group is salted twice, so each round connects the other's cells.
        """

        def get_cell_id(salt_round: Column) -> Column:
            return F.xxhash64(
                "group",
                salt_round,
                F.pmod(F.xxhash64("group", "node", salt_round), "blocks"),
            )

        salt_rounds = F.when(F.col("blocks").isNull(), F.lit([0])).otherwise(
            F.lit([0, 1])
        )
        with_block_counts = join_skewed(group_members, skewed_groups, ["group"], "left")
        return with_block_counts.groupBy("node").agg(
            F.flatten(F.collect_list(F.transform(salt_rounds, get_cell_id))).alias(
                "cells"
            )
        )

    def _confirm(self, assigned_texts: DataFrame) -> DataFrame:
        """Replicate each ``text`` and its ``label`` to all its ``cells``, and return the edges verified in them."""
        cells = assigned_texts.select(F.explode("cells").alias("cell"), "label", "text")
        return self.steps.store(
            map_groups(
                cells, "cell", self.similarity.links, "source bigint, target bigint"
            )
        )

    def _in_divided_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets with more than one ``label``, regrouped by each bucket's minimum label."""
        labelled = self.steps.cache(
            members.select("bucket", "node", "n_shingles", "label")
        )
        buckets = labelled.groupBy("bucket").agg(
            F.min("label").alias("group"), F.max("label").alias("other")
        )
        split_buckets = self.steps.cache(buckets.filter("group < other").drop("other"))
        return self.steps.store(
            join_skewed(labelled, split_buckets, ["bucket"], "inner")
        )

    def _hopeless(self, texts: DataFrame) -> DataFrame:
        """Return the nodes with too many shingles unique to them to reach the similarity threshold with any other text.

        This prunes, in linear time, large groups of texts that only share a passage.
        """
        hashed = with_computed_column(
            texts,
            "hashes",
            self.similarity.shingle_hashes,
            F.col("text"),
            "array<bigint>",
        )
        by_shingle = hashed.select(
            "node", "n_shingles", F.explode("hashes").alias("shingle")
        ).groupBy("shingle")
        shingle_counts = by_shingle.agg(
            F.count("*").alias("size"),
            *(F.min(name).alias(name) for name in ("node", "n_shingles")),
        )
        unique_counts = (
            shingle_counts.filter("size = 1").groupBy("node", "n_shingles").count()
        )
        return unique_counts.filter(
            100 * F.col("count") > (100 - self.similarity.percent) * F.col("n_shingles")
        )

    def _block_pairs(self, group_members: DataFrame) -> DataFrame:
        """Assign a cell to every pair of blocks in a group, unless both are in the group's largest component."""
        component_stats = group_members.groupBy("group", "label").agg(
            F.sum(self._weight()).alias("weight"), F.count("*").alias("texts")
        )
        totals = (F.sum(name).alias(name) for name in ("weight", "texts"))
        largest = F.max(F.struct("weight", "texts", "label")).alias("largest")
        group_stats = self.steps.cache(
            component_stats.groupBy("group").agg(largest, *totals)
        )
        remaining_weight = F.col("weight") - F.col("largest.weight")
        # A cell's cost is the product of its two block weights.
        max_load = (
            max_group_load(
                group_stats, remaining_weight.cast("double") * F.col("weight")
            )
            ** 0.5
        )
        groups = group_stats.select(
            "group",
            F.col("largest.label").alias("largest"),
            self._blocks(
                F.col("largest.weight"), F.col("largest.texts"), max_load
            ).alias("inner"),
            self._blocks(
                remaining_weight, F.col("texts") - F.col("largest.texts"), max_load
            ).alias("outer"),
        )
        in_largest = F.col("label") == F.col("largest")
        inner_blocks = F.col("inner")
        outer_blocks = F.col("outer")
        node_hash = F.xxhash64("group", "node")
        block = F.when(
            in_largest, outer_blocks + F.pmod(node_hash, inner_blocks)
        ).otherwise(F.pmod(node_hash, outer_blocks))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
        )
        cells = F.transform(
            paired_blocks,
            lambda other: F.xxhash64(
                "group", F.least(block, other), F.greatest(block, other)
            ),
        )
        return join_skewed(group_members, groups, ["group"], "inner").select(
            "node", "label", cells.alias("cells")
        )

    def _weight(self) -> Column:
        return F.least(
            F.greatest("n_shingles", F.lit(self.block_shingles // 2000)),
            F.lit(self.block_shingles),
        )

    def _blocks(self, weight: Column, texts: Column, max_load: float) -> Column:
        """Return the number of blocks: enough to bound the block size, or more if a block would exceed ``max_load``."""
        blocks_for_balance = F.least(
            F.ceil(weight / max_load), F.floor(texts / _LEAST_TEXTS)
        )
        return F.greatest(F.ceil(weight / self.block_shingles), blocks_for_balance)
