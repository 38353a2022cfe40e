"""Approximate maximum inner product search using collision counting in query-centred windows.

Implements the query-aware LSH of Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search" (2015). Each index shard keeps its vectors sorted along random projections. A query defines a
window around its own projection in each sorted array, and vectors that fall in enough windows are scored exactly.
Virtual rehashing widens the windows until the search radius covers the top ``k`` candidates found.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.dealing import WeightedPartitioner
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.text import concat_ranges
from tillhouse.runtime import get_shuffle_partitions

# Window half-width, as a multiple of the search radius.
_HALF_WIDTH = 1.6
# Distances are measured on the unit sphere, so the maximum is 2.
_FIRST_RADIUS, _GROWTH, _DIAMETER = 0.05, 4, 2
# Queries are searched in groups. Each group starts at this fraction of the previous group's median final radius.
_GROUP_SIZE, _HEAD_START = 32, 0.75
# Each sorted array is split into this many steps, with a prefix bitset of the vectors before each step.
_STEPS = 128
_TILE_KEYS = ("length", "shard", "block")
# Blocks with fewer queries than this don't justify the cost of sorting a shard again.
_SMALL_BLOCK = 1024
_TILES_PER_CORE = 2


@dataclass(frozen=True)
class CollisionSearch:
    """Finds each query's ``k`` nearest neighbours, missing each with a probability of at most ``miss_rate``.

    More ``projections`` leave fewer candidates to score. All vectors are indexed in shards of about ``shard_size``,
    and a task searches one shard for a block of up to about ``block_size`` queries. A shard is shuffled and sorted
    once per block, so blocks shrink only as much as needed to keep all cores busy.
    """

    k: int = 20
    projections: int = 96
    miss_rate: float = 0.05
    shard_size: int = 16384
    block_size: int = 16384
    seed: int = 0

    def __post_init__(self):
        if not (
            self.k >= 1 and 1 <= self.projections <= 255 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "Expected k of at least 1, 1 to 255 projections and a miss rate between 0 and 1"
            )

    def nearest(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact inner product
        in double precision, with ties broken by the smaller id. A query isn't compared with its own id or with vectors
        of a different dimension, and gets all candidates if there are ``k`` or fewer. Rows with a null id, and vectors
        that are null, zero or have a null or non-finite component, are skipped. Duplicate ids count once, with their
        highest score. Empty input returns no rows.
        """
        return self._nearest(queries, vectors, self.collision_threshold)

    def recall(self, queries: DataFrame, vectors: DataFrame) -> float | None:
        """Return the recall of ``nearest`` against a brute-force search, or None if there are no true neighbours."""
        approximate_df = self.nearest(queries, vectors).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        exact_df = self._nearest(queries, vectors, threshold=0).join(
            approximate_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(F.avg(F.coalesce("found", F.lit(0)))).first()[0]

    def tiling(self, vectors: int, queries: int, cores: int) -> tuple[int, int]:
        """Return the number of index shards and query blocks. Each vector is shuffled once per block."""
        num_shards = 1 + vectors // self.shard_size
        min_blocks = min(
            math.ceil(_TILES_PER_CORE * cores / num_shards), 1 + queries // _SMALL_BLOCK
        )
        return num_shards, max(1 + queries // self.block_size, min_blocks)

    def _nearest(
        self, queries: DataFrame, vectors: DataFrame, threshold: int
    ) -> DataFrame:
        ship_library(vectors.sparkSession)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        vector_partitioner = _build_partitioner(vectors, self.shard_size)
        query_partitioner = _build_partitioner(queries, self.block_size)
        num_shards, num_blocks = self.tiling(
            vector_partitioner.total, query_partitioner.total, cores
        )

        def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
            valid_df = _filter_valid_embeddings(df).withColumn(
                "length", F.size("embedding")
            )
            replicated_df = valid_df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            # The search is CPU-bound, so partitions must not be coalesced by data size.
            return replicated_df.repartition(
                4 * min(num_shards * num_blocks, get_shuffle_partitions(df)),
                *_TILE_KEYS
            ).groupBy(*_TILE_KEYS)

        cogrouped = group_by_tile(
            query_partitioner.dealt("block", num_blocks), "shard", num_shards
        ).cogroup(
            group_by_tile(
                vector_partitioner.dealt("shard", num_shards), "block", num_blocks
            )
        )
        candidates_df = cogrouped.applyInArrow(
            lambda block, shard: self._search(block, shard, threshold),
            "query_id bigint, vec_id bigint, score double",
        )
        if vector_partitioner.hot_keys or query_partitioner.hot_keys:
            candidates_df = candidates_df.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = candidates_df.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked_df.where(F.col("rank") <= self.k)

    @property
    def collision_threshold(self) -> int:
        """The highest collision count that a vector within the radius reaches with probability >= ``1 - miss_rate``."""
        collision_prob = math.erf(_HALF_WIDTH / math.sqrt(2))
        trials = self.projections
        binomial_pmf = (
            math.comb(trials, hits)
            * collision_prob**hits
            * (1 - collision_prob) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    def _search(self, block: pa.Table, shard: pa.Table, threshold: int) -> pa.Table:
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if block.num_rows and shard.num_rows:
            # Sort the inputs so that a retried task finds the same neighbours.
            block = block.sort_by("vec_id")
            shard = shard.sort_by("vec_id")
            index = _ProjectionIndex(
                shard["vec_id"].to_numpy(),
                _to_embedding_matrix(shard),
                self.projections,
                self.seed,
            )
            query_ids = block["vec_id"].to_numpy()
            top_k = index.search(
                query_ids,
                _to_embedding_matrix(block).astype(np.float64),
                self.k,
                threshold,
            )
            matches += [
                (np.full(len(ids), query_id), ids, scores)
                for query_id, (ids, scores) in zip(query_ids, top_k)
            ]
        table = pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )
        deduplicated = table.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return deduplicated.rename_columns({"score_max": "score"})


class _ProjectionIndex:
    """Index of one shard's vectors, sorted along random projections.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by adding a coordinate, which is 0 for
    queries. This reduces maximum inner product search to nearest neighbour search.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self.ids, self.vectors = ids, vectors
        norms = np.hypot.reduce(np.abs(vectors), axis=1, dtype=np.float64)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, augmented.shape[1])
        )
        projected = self.directions @ augmented.T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        steps = np.zeros(self.order.shape, np.uint8)
        np.put_along_axis(
            steps, self.order, np.arange(len(ids)) * _STEPS // len(ids), axis=1
        )
        self.before_step = np.zeros(
            (_STEPS + 1, projections, -(-len(ids) // 8)), np.uint8
        )
        for step, bitsets in enumerate(self.before_step):
            bitsets[:] = np.packbits(steps < step, axis=1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, threshold: int
    ) -> list[tuple]:
        """Return the ids and scores of the top ``k`` vectors found for each query."""
        top_k, radius = [], _FIRST_RADIUS
        for start in range(0, len(queries), _GROUP_SIZE):
            group = slice(start, start + _GROUP_SIZE)
            group_top_k, radii = self._widen(
                query_ids[group], queries[group], k, threshold, radius
            )
            top_k += group_top_k
            radius = max(_HEAD_START * np.median(radii), _FIRST_RADIUS)
        return top_k

    def _widen(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold: int,
        radius: float,
    ) -> tuple:
        """Expand from ``radius`` until the windows cover each query's top ``k``. Return the results and final radii."""
        norms = np.hypot.reduce(np.abs(queries), axis=1)
        centres = self.directions[:, :-1] @ (queries / norms[:, None]).T
        top_k = [(self.ids[:0], np.zeros(0))] * len(queries)
        visited = self.ids == query_ids[:, None]
        radii = np.full(len(queries), radius)
        is_active = np.ones(len(queries), bool)
        while is_active.any():
            starts, ends = (
                self._places_of(centres + sign * _HALF_WIDTH * radii)
                for sign in (-1, 1)
            )
            for query_idx in np.flatnonzero(is_active):
                counts = self._collisions(starts[query_idx], ends[query_idx])
                min_collisions = threshold if radii[query_idx] < _DIAMETER else 0
                if np.count_nonzero(counts >= min_collisions) < 4 * k:
                    # Always score the top few candidates to bound the k-th distance, and so the final radius, early.
                    min_collisions = np.sort(counts, kind="stable")[
                        -min(4 * k, len(counts))
                    ]
                candidates = np.flatnonzero(
                    (counts >= min_collisions) & ~visited[query_idx]
                )
                visited[query_idx, candidates] = True
                scores = np.einsum(
                    "ij,j->i",
                    self.vectors.take(candidates, axis=0).astype(np.float64),
                    queries[query_idx],
                )
                top_k[query_idx] = _merge_top_k(
                    k, *top_k[query_idx], self.ids[candidates], scores
                )

                cosine = (
                    top_k[query_idx][1][-1] / norms[query_idx] / self.scale
                    if len(top_k[query_idx][1]) == k
                    else -1
                )
                kth_distance = (
                    math.sqrt(2 - 2 * min(cosine, 1)) if cosine > -1 else _DIAMETER
                )
                is_active[query_idx] = radii[query_idx] < kth_distance
                radii[query_idx] = min(_GROWTH * radii[query_idx], kth_distance)
        return top_k, radii

    def _places_of(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion index of each query's value in each sorted array, with one row per query."""
        return np.column_stack(list(map(np.searchsorted, self.sorted, values)))

    def _collisions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the windows that contain each vector.

        Narrow windows are read from the sorted arrays. Wide windows are rounded outward to step boundaries, which
        loses no collisions, and computed as the difference of two prefix bitsets.
        """
        widths = ends - starts
        num_vectors = len(self.ids)
        projection_ids = np.arange(len(starts))
        if widths.sum() * 64 < self.order.size:
            in_window = self.order.ravel()[
                concat_ranges(projection_ids * num_vectors + starts, widths)
            ]
            return np.bincount(in_window, minlength=num_vectors).astype(np.uint8)
        start_steps = starts * _STEPS // num_vectors
        end_steps = -(-ends * _STEPS // num_vectors)
        in_window = (
            self.before_step[end_steps, projection_ids]
            ^ self.before_step[start_steps, projection_ids]
        )
        return np.unpackbits(in_window, axis=1, count=num_vectors).sum(
            axis=0, dtype=np.uint8
        )


def _merge_top_k(
    k: int,
    ids: np.ndarray,
    scores: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple:
    """Merge new candidates into the top ``k``, keeping the highest score per id, in descending score order."""
    meets_cutoff = new_scores >= (scores[-1] if len(scores) == k else -np.inf)
    ids = np.append(ids, new_ids[meets_cutoff])
    scores = np.append(scores, new_scores[meets_cutoff])
    score_by_id: dict[int, float] = {}
    for idx in np.lexsort((ids, -scores)):
        score_by_id.setdefault(ids[idx], scores[idx])
        if len(score_by_id) == k:
            break
    return np.array(list(score_by_id), np.int64), np.array(list(score_by_id.values()))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _build_partitioner(df: DataFrame, partition_size: int) -> WeightedPartitioner:
    # Re-alias the columns to avoid ambiguous references when the queries are derived from the vectors table.
    aliased_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS embedding"
    ).dropna(subset="vec_id")
    return WeightedPartitioner(aliased_df, "vec_id", F.lit(1), partition_size)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    # NaN is greater than any number in Spark, and a null component makes the first predicate null.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.where(is_finite & F.exists("embedding", lambda value: value != 0))
