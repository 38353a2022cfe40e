"""Entity resolution: grouping ids that are transitively linked by shared values.

Groups are the connected components of the link graph, computed with the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the
component size, the edge count never exceeds that of the input, and no step collects a node's adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.runtime import materialized


def group_linked_keys(df: DataFrame, key: str, match_col: str) -> DataFrame:
    """Return one row per integer ``key`` with its ``group_id`` (the smallest key in the group) and ``group_size``.

    Two keys are linked if they share a non-null value of ``match_col``. An unlinked key forms its own group.
    A value shared by n keys produces n - 1 edges, each pointing to the smallest of those keys.
    """
    key_values = df.select(
        F.col(key).cast("bigint").alias("member"), F.col(match_col).alias("value")
    ).dropna()
    key_ranges = key_values.groupBy("value").agg(
        F.min("member").alias("root"), F.max("member").alias("last")
    )
    roots = key_ranges.where(F.col("root") < F.col("last")).drop("last")
    components = connected_components(
        join_dimension(key_values, roots, "value").select("member", "root")
    )

    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    memberships = join_dimension(components, sizes, "root").unionByName(
        sizes.withColumn("member", F.col("root"))
    )
    all_keys = (
        df.select(key)
        .distinct()
        .join(memberships.withColumnRenamed("member", key), key, "left")
    )
    return all_keys.select(
        key,
        F.coalesce("root", key).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given edges from a ``member`` to a smaller ``root``.

    The smallest id of a component has no row of its own. Every iteration is materialized to shared storage.
    """
    edges = materialized(
        _compress_paths(_remove_self_loops_and_duplicates(edges)), "links"
    )
    while not _has_converged(edges):
        edges = materialized(_large_star(edges), "links")
        edges = materialized(_compress_paths(_small_star(edges)), "links")
    return edges


def _remove_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("member") != F.col("root")).distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("member").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest id that its root points to, if any."""
    joined = join_dimension(
        edges, _get_min_roots(edges).withColumnRenamed("member", "root"), "root", "left"
    )
    return joined.select("member", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each member and its other roots to the member's smallest root."""
    min_roots = _get_min_roots(edges)
    root_edges = join_dimension(edges, min_roots, "member").select("root", "lowest")
    return _remove_self_loops_and_duplicates(
        min_roots.union(root_edges).toDF("member", "root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every member has exactly one root and is not itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "member")).alias("is_member", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("links")
    )
    return degrees.where("is_member = 1 AND links > 1").isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within each Arrow batch. This preserves the components and saves iterations."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, endpoints = np.unique(
                np.concatenate([col.to_numpy() for col in batch.columns]),
                return_inverse=True,
            )
            src, dst = endpoints.reshape(2, batch.num_rows)
            indices = np.arange(len(ids))
            parent = indices.copy()
            while (parent[src] != parent[dst]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[src], parent[dst]),
                    np.minimum(parent[src], parent[dst]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            is_member = parent != indices
            yield pa.record_batch(
                {"member": ids[is_member], "root": ids[parent[is_member]]}
            )

    return edges.mapInArrow(compress_batches, "member bigint, root bigint")
