"""Exact top-k inner products, pruned by norms and by partial sums in an SVD-rotated basis.

The method follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.arrays import (
    changes,
    flatten_values,
    sizes_to_run_ids,
    concat_ranges,
)
from emberlake.llm.tables import job_steps
from emberlake.llm.tasks import map_blocks, map_groups
from emberlake.operators.ordering import add_surrogate_key
from emberlake.sources.scratch import stage

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
# Number of candidates scanned between threshold updates, and batch size for exact inner products.
_TILE, _PRODUCTS = 256, 1 << 14
_LEAST_BLOCK_ROWS = 1 << 12
_MOST_BLOCK_VALUES = 1 << 20
# Fraction of the total squared norm captured by the leading coordinates, whose partial sum is always computed.
_LEADING_ENERGY = 0.8
# Bounds are widened by this fraction of the product of both norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and overflowing components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < 2.0**62 / scale, F.floor(x.cast("double") * scale)),
    )


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, block_rows: int | None = None
) -> DataFrame:
    """Find each query's ``k`` largest inner products with other rows, given ``vec_id`` and an integer ``vector``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Rows with a null id,
    vector or component are ignored. Shorter vectors are zero-padded. Rows with duplicate ids are treated as separate
    queries and candidates. Raises ``ValueError`` if scores could overflow 64 bits.

    Vectors are split into blocks by descending norm. The first block sets a score threshold for each query, which then
    scans only the blocks whose maximum norm could meet it. A task holds one block from each side at a time.
    ``block_rows`` does not affect the result; by default it scales with the table size, capped to fit task memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    valid_df = vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        ).alias("norm"),
        F.monotonically_increasing_id().alias("row"),
    )
    with job_steps(vectors.sparkSession) as steps:
        valid_df = steps.store(valid_df)
        summary = valid_df.agg(
            F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max("norm")
        )
        row_count, query_count, dimensions, max_norm = (
            value or 1 for value in summary.first()
        )
        if max_norm >= 2.0**31:
            raise ValueError("Inner products of these vectors do not fit into 64 bits")
        block_rows = block_rows or max(
            _LEAST_BLOCK_ROWS, min(row_count // 64, _MOST_BLOCK_VALUES // dimensions)
        )
        grid = _BlockGrid(
            _SvdBasis.of(valid_df, dimensions), k, -(-query_count // block_rows)
        )
        ordered_df = add_surrogate_key(
            valid_df, [F.desc("norm"), "vec_id", "row"], "position"
        )

        candidates = ordered_df.withColumn(
            "block", F.call_function("div", F.col("position") - 1, F.lit(block_rows))
        )
        queries = ordered_df.filter("asks")
        initial_queries = queries.withColumns(
            {"block": F.lit(0), "floor": F.lit(_NO_SCORE)}
        )
        hits = stage(grid.search(initial_queries, candidates.filter("block = 0")))
    if row_count > block_rows:
        thresholds = hits.groupBy(F.col("query").alias("position")).agg(
            F.when(F.count("*") == k, F.min("score"))
            .otherwise(_NO_SCORE)
            .alias("floor")
        )
        bounded_queries = queries.join(thresholds, "position", "left").fillna(
            {"floor": _NO_SCORE}
        )
        probes = bounded_queries.withColumn(
            "block", F.explode(_candidate_blocks(ordered_df, row_count, block_rows))
        )
        hits = hits.union(grid.search(probes, candidates.filter("block > 0")))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _candidate_blocks(
    ordered_df: DataFrame, row_count: int, block_rows: int, max_samples: int = 1024
) -> Column:
    """Return the remaining blocks a query must scan, based on the maximum norms of up to ``max_samples`` blocks."""
    num_blocks = -(-row_count // block_rows)
    stride = -(-num_blocks // max_samples)
    sample_df = ordered_df.filter(
        (F.col("position") - 1) % (stride * block_rows) == 0
    ).select("norm")
    norms = F.lit(sample_df.toArrow()["norm"].to_numpy() * (1 + _BOUND_TOLERANCE))
    end = stride * F.size(
        F.filter(norms, lambda norm: norm * F.col("norm") >= F.col("floor"))
    )
    return F.when(end > 1, F.sequence(F.lit(1), F.least(end, F.lit(num_blocks)) - 1))


@dataclass(frozen=True)
class _SvdBasis:
    """The right singular vectors of the dataset, which concentrate most of the energy in a few leading coordinates."""

    rotation: np.ndarray
    leading: int

    @classmethod
    def of(cls, df: DataFrame, dimensions: int) -> _SvdBasis:
        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dimensions, dimensions))
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dimensions).astype(float)
                gram += matrix.T @ matrix
            yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

        partial_grams = map_blocks(
            df.select("vector"), compute_partial_gram, "cell bigint, value double"
        )
        cells, values = partial_grams.groupBy("cell").sum("value").toArrow().columns
        gram = np.zeros((dimensions, dimensions))
        gram.flat[cells.to_numpy()] = values.to_numpy()
        rotation, energy, _ = np.linalg.svd(gram)
        return cls(
            rotation,
            int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())) + 1,
        )

    def bounding(self, matrix: np.ndarray) -> np.ndarray:
        """Reduce each row to its leading coordinates, its residual norm and a tolerance term.

        By Cauchy-Schwarz, inner products of the reduced rows are upper bounds on those of the original rows.
        """
        rotated = matrix @ self.rotation
        residual_norm = np.linalg.norm(rotated[:, self.leading :], axis=1)
        norm = np.linalg.norm(rotated, axis=1)
        return np.column_stack(
            (rotated[:, : self.leading], residual_norm, norm * _BOUND_TOLERANCE**0.5)
        )


@dataclass(frozen=True)
class _BlockGrid:
    """Co-partitions each query block with the candidate blocks it must scan."""

    basis: _SvdBasis
    k: int
    query_blocks: int

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        salted_df = queries.withColumn(
            "lane", F.pmod(F.xxhash64("position"), F.lit(self.query_blocks))
        )
        replicated_df = candidates.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(self.query_blocks - 1)))
        )
        cell = (
            F.col("block").cast("bigint") * self.query_blocks + F.col("lane")
        ).alias("cell")
        combined_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)
        keyed_df = combined_df.select(
            cell, "position", "vec_id", "vector", "norm", "floor"
        )
        return map_groups(keyed_df, "cell", self._cells, _HITS_SCHEMA)

    def _cells(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cell_starts = np.flatnonzero(changes(batch["cell"].to_numpy()))
        for start, end in zip(cell_starts, [*cell_starts[1:], len(batch)]):
            cell = batch[start:end]
            queries = cell.filter(cell["floor"].is_valid())
            candidates = cell.filter(cell["floor"].is_null())
            yield self._scan(queries, candidates.sort_by("position"))

    def _scan(
        self, queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return each query's top-k hits scoring at least ``floor``. Candidates must be sorted by descending norm."""
        left, right = (
            _to_matrix(side["vector"], len(self.basis.rotation))
            for side in (queries, candidates)
        )
        left_bounds = self.basis.bounding(left)
        right_bounds = self.basis.bounding(right)
        query_pos = queries["position"].to_numpy()
        query_norms = queries["norm"].to_numpy() * (1 + _BOUND_TOLERANCE)
        candidate_pos, ids, norms = (
            candidates[name].to_numpy() for name in ("position", "vec_id", "norm")
        )
        # A candidate must score above the threshold, or tie with it and have an id no greater than max_id.
        threshold = queries["floor"].to_numpy().copy()
        max_id = np.full(len(queries), _NO_ID)
        top_k = np.empty((3, 0), np.int64)
        for tile_start in range(0, len(right), _TILE):
            active = np.flatnonzero(query_norms * norms[tile_start] >= threshold)
            if not len(active):
                break
            bounds = (
                left_bounds[active] @ right_bounds[tile_start : tile_start + _TILE].T
            )
            rows, columns = np.nonzero(bounds >= threshold[active, None])
            for i in range(0, len(rows), _PRODUCTS):
                query = active[rows[i : i + _PRODUCTS]]
                candidate = tile_start + columns[i : i + _PRODUCTS]
                scores = np.einsum("ij,ij->i", left[query], right[candidate])
                mask = (scores > threshold[query]) | (
                    (scores == threshold[query]) & (ids[candidate] <= max_id[query])
                )
                mask &= query_pos[query] != candidate_pos[candidate]
                top_k = np.hstack(
                    (top_k, [query[mask], ids[candidate[mask]], scores[mask]])
                )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            query, max_id[query], threshold[query] = top_k[:, rank == self.k - 1]
            top_k = top_k[:, rank < self.k]
        query, candidate, scores = top_k
        query_ids = queries["vec_id"].take(query)
        return pa.record_batch(
            {
                "query": query_pos[query],
                "query_id": query_ids,
                "vec_id": candidate,
                "score": scores,
            }
        )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values, offsets = flatten_values(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[sizes_to_run_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = values
    return matrix
