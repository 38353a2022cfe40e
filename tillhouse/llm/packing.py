"""Pack tokenized documents into few fixed-length sequences, splitting only documents longer than one sequence.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. A lower bound from dual feasible
functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001) identifies
partitions that are provably optimal. Underfilled sequences from the other partitions are reshuffled and repacked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    split_binary,
    materialize,
    hash_partition_id,
    ship_library,
)
from tillhouse.llm.text import sizes_to_offsets
from tillhouse.llm.tokenization import TOKEN_DTYPE
from tillhouse.operators.profiling import union_all

_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, final boolean"
)
# Try the rounding functions u(1) to u(20); higher orders converge to the unrounded size.
_ROUNDINGS = np.arange(1, 21)[:, None]


def split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each document's ``token_ids`` into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, 0-based ``piece``, ``start``, ``length`` and the piece's ``token_ids``. A row without tokens
    produces no pieces.
    """
    chunks = split_binary("token_ids", capacity * TOKEN_DTYPE.itemsize)
    pieces = docs.select("doc_id", F.posexplode(chunks).alias("piece", "token_ids"))
    length = (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize).cast("bigint")
    start = (F.col("piece").cast("bigint") * capacity).alias("start")
    return pieces.select(
        "doc_id", "piece", start, length.alias("length"), "token_ids"
    ).where("length > 0")


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    pieces_per_partition: int = 50_000,
    max_reshuffles: int = 2,
) -> DataFrame:
    """Split each row's ``token_ids`` into pieces and pack them into sequences of at most ``capacity`` tokens.

    Returns the columns of ``split_into_pieces`` and ``pack_pieces``. Every row is packed, even if its id is null or
    duplicated, and the order of equal-length pieces is unspecified. Other columns are ignored, and empty input
    returns no rows.
    """
    return pack_pieces(
        split_into_pieces(docs, capacity),
        capacity,
        pieces_per_partition,
        max_reshuffles,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    max_reshuffles: int = 2,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0, and sequence ids are arbitrary. Packing uses only lengths and
    row ids. A task packs about ``pieces_per_partition`` pieces at a time, and sequences are reshuffled at most
    ``max_reshuffles`` times. A repacking is kept only if it doesn't increase the number of sequences.
    """
    ship_library(pieces.sparkSession)
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("length").cast("bigint"),
        F.struct("*").alias("content"),
    )
    materialized_df = materialize(indexed_df, "pieces")
    pending_df = materialized_df.selectExpr(
        "row", "length", "row AS sequence_id", "0L AS offset"
    )
    finalized_dfs = []
    for iteration in range(1 + max_reshuffles):
        num_pending = pending_df.count()
        if not num_pending:
            break
        partition_id = hash_partition_id(
            F.struct("sequence_id", F.lit(iteration)),
            1 + num_pending // pieces_per_partition,
        )
        by_partition = pending_df.withColumn("partition", partition_id).groupBy(
            "partition"
        )
        packed_df = materialize(
            by_partition.applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLACEMENT_SCHEMA
            ),
            "packing",
        )
        finalized_dfs.append(packed_df.where("final").drop("final"))
        pending_df = packed_df.where("NOT final").drop("final")
    placements_df = union_all([*finalized_dfs, pending_df]).drop("length")
    return materialized_df.join(placements_df, "row").select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin it fits in.

    Returns each item's bin id (the index of the first item placed in that bin) and its offset within the bin.
    """
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack these items.

    A dual feasible function transforms sizes so that items that fit in one bin still do, which makes the transformed
    total a lower bound. The identity and the rounding functions are evaluated at every cutoff, after dropping items
    smaller than the cutoff and counting items that leave less free space than the cutoff as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    quotients, remainders = np.divmod(sizes * (_ROUNDINGS + 1), capacity)
    dual_feasible_functions = [
        sizes,
        *np.where(remainders == 0, sizes * _ROUNDINGS, quotients * capacity),
    ]
    lower_cutoffs = np.arange(capacity // 2 + 1)
    upper_cutoffs = capacity - lower_cutoffs + 1
    full_bins = len(lengths) - sizes_to_offsets(counts)[upper_cutoffs]
    bound = 0
    for values in dual_feasible_functions:
        prefix_sums = sizes_to_offsets(values * counts)
        bound = max(
            bound,
            (
                full_bins
                - (prefix_sums[lower_cutoffs] - prefix_sums[upper_cutoffs])
                // values[capacity]
            ).max(),
        )
    return int(bound)


def _repack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences. Mark all ``final`` if the lower bound is met, otherwise only full ones."""
    columns = (
        table.select(["row", "length", "sequence_id", "offset"]).sort_by("row").columns
    )
    row_ids, lengths, sequence_ids, offsets = (values.to_numpy() for values in columns)
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if (new_offsets == 0).sum() <= (offsets == 0).sum():
        sequence_ids = row_ids[bin_ids]
        offsets = new_offsets
    unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    is_final = (np.bincount(inverse, lengths)[inverse] == capacity) | (
        len(unique_ids) == bin_count_lower_bound(lengths, capacity)
    )
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "final": is_final,
        }
    )
