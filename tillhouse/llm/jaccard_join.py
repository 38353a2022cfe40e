"""Exact Jaccard self-join on documents' word shingles, using prefix filtering with multiple global orderings.

Two sufficiently similar sets share a prefix token under any global token ordering (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013). The steps are:

1. Count each shingle's document frequency. The first ordering puts rare shingles first, so most documents have a
   prefix whose shingles occur nowhere else and can be pruned.
2. Deduplicate identical sets, using the smallest id as the representative.
3. For each of a set's prefix shingles, assign it to the block of the smallest-id set with that shingle in its prefix.
   Sets that share a prefix shingle then share a block, without materializing a row per candidate pair.
4. Split blocks into tiles of bounded size. Within a tile, verify the pairs that share a prefix shingle under every
   ordering by counting their overlap.

Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus_totals import (
    CorpusAggregation,
    NgramOccurrences,
    ShardingConfig,
)
from tillhouse.llm.tasks import materialize, hash_partition_id
from tillhouse.llm.text import (
    to_binary_array,
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    to_bytes_and_offsets,
    segment_sums,
    split_words,
    rolling_hashes,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.matching import connected_components

# Fixed overhead added to each set's shingle count, so that tiles are bounded in both sets and shingles.
_SET_WEIGHT = 1024
_EDGE_SCHEMA = pa.schema(
    {"root": pa.int64(), "member": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one shingle.
    Texts that are null or have no words produce an empty set and never match; neither do rows with a null id. Rows with
    the same id count as one document with the union of their matches. Texts are never truncated, and the threshold is
    inclusive. Other columns are ignored regardless of name, and empty input returns no rows.

    The remaining settings only affect performance. ``orders`` is the number of prefix filters. A tile compares two
    chunks, each of about ``chunk_sets`` small sets or fewer large ones.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    chunk_sets: int = 384
    sharding: ShardingConfig = ShardingConfig()

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.chunk_sets) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes at least 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        The cost for a large cluster of near-duplicates is roughly linear rather than quadratic: each chunk is first
        self-joined, and then only the sets outside a block's largest component are compared with the rest of the block.
        """
        sets = self._sets(docs)
        distinct_sets, duplicate_edges = _deduplicate_sets(sets)
        members = _assign_blocks(distinct_sets)
        edges = materialize(
            self._spanning_links(self._own_chunks(members), sets), "links"
        )
        components = connected_components(duplicate_edges.unionByName(edges))
        large_blocks = members.where(self._chunks("block_weight", "block_sets") > 1)
        if not large_blocks.isEmpty():
            labelled = join_dimension(
                large_blocks,
                components.toDF("doc_id", "component"),
                "doc_id",
                "left",
                sample_from=sets,
            )
            labelled = materialize(
                labelled.withColumn("component", F.coalesce("component", "doc_id")),
                "large-blocks",
            )
            new_edges = materialize(
                self._spanning_links(self._chunk_pairs(labelled), sets), "links"
            )
            components = (
                components
                if new_edges.isEmpty()
                else connected_components(components.unionByName(new_edges))
            )
        with_roots = join_dimension(
            sets.select("doc_id", "n_shingles"),
            components.toDF("doc_id", "root"),
            "doc_id",
            "left",
        )
        return with_roots.select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as ``doc_id``, ``other_id`` and ``similarity``, with ``doc_id < other_id``.

        All matches between distinct sets are returned, with each set represented by its smallest id. Every other
        document with the same set is paired once with that representative, with similarity 1.
        """
        sets = self._sets(docs)
        distinct_sets, duplicate_edges = _deduplicate_sets(sets)
        tiles = self._chunk_pairs(
            _assign_blocks(distinct_sets).withColumn("component", F.col("doc_id"))
        )
        edges = self._links(tiles, sets, spanning=False).unionByName(
            duplicate_edges.withColumn("similarity", F.lit(1.0))
        )
        return (
            edges.groupBy("root", "member")
            .agg(F.max("similarity"))
            .toDF("doc_id", "other_id", "similarity")
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the rows of ``docs`` whose id is null or the smallest in its connected component."""
        duplicates = materialize(
            self.groups(docs).where("component_id < doc_id").select("doc_id"),
            "near-duplicates",
        )
        return docs.join(
            duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold aren't lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _prefix_sizes(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Count the shared shingles in each prefix. Shingles unique to a document come first in every ordering."""
        numerator, denominator = self._ratio
        min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
        return np.maximum(shared_counts - min_overlap + 1, 0)

    def _sets(self, docs: DataFrame) -> DataFrame:
        """Compute ``n_shingles`` per row, plus ``digest``, shared ``shingles`` and ``prefix`` for match candidates.

        Blocks and tiles use the surrogate key ``row``, because ``doc_id`` need not be unique.
        """
        # Collisions from truncating keys to 32 bits only overestimate a rare shingle's frequency.
        frequency_agg = CorpusAggregation(
            partial(_extract_shingles, self.shingle_words),
            _unit_counts,
            np.add,
            0,
            np.uint32,
        )
        schema = "doc_id bigint, n_shingles bigint, digest binary, shingles binary, prefix array<bigint>"
        input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
        sets = frequency_agg.apply(input_df, self._rarest_first, schema, self.sharding)
        return materialize(
            sets.withColumn("row", F.monotonically_increasing_id()), "shingle-sets"
        )

    def _rarest_first(
        self, shard: pa.Table, occurrences: NgramOccurrences, frequencies: np.ndarray
    ) -> pa.Table:
        offsets = sizes_to_offsets(occurrences.per_row)
        is_shared = frequencies > 1
        shared_counts = segment_sums(is_shared, offsets)
        prefix_sizes = (
            self._prefix_sizes(occurrences.per_row, shared_counts)
            * shard["doc_id"].is_valid().to_numpy()
        )
        is_candidate = prefix_sizes > 0
        keep_mask = is_shared & np.repeat(is_candidate, occurrences.per_row)
        shared_counts = shared_counts * is_candidate
        shingles = occurrences.keys[keep_mask][
            np.lexsort(
                (
                    frequencies[keep_mask],
                    np.repeat(np.arange(len(shared_counts)), shared_counts),
                )
            )
        ]
        prefixes = shingles[
            concat_ranges(sizes_to_offsets(shared_counts)[:-1], prefix_sizes)
        ].view(np.int64)
        full_sets = zip(np.split(occurrences.keys, offsets[1:-1]), is_candidate)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": occurrences.per_row,
                "digest": pa.array(
                    [
                        xxhash.xxh128_digest(keys) if eligible else None
                        for keys, eligible in full_sets
                    ],
                    "binary",
                ),
                "shingles": to_binary_array(shingles, sizes_to_offsets(shared_counts)),
                "prefix": pa.ListArray.from_arrays(
                    sizes_to_offsets(prefix_sizes).astype(np.int32), prefixes
                ),
            }
        )

    def _chunks(self, weight: Column | str, num_sets: Column | str) -> Column:
        capacity = F.lit(self.chunk_sets * _SET_WEIGHT)
        return F.least(F.ceil(F.try_divide(weight, capacity)), num_sets).cast("int")

    def _own_chunks(self, members: DataFrame) -> DataFrame:
        """Build a self-join tile per chunk. Multi-chunk blocks are partitioned with two salts so edges cross chunks."""
        num_chunks = self._chunks("block_weight", "block_sets")
        salted = members.withColumn(
            "way", F.explode(F.sequence(F.lit(0), (num_chunks > 1).cast("int")))
        )
        chunk = F.col("way") * num_chunks + hash_partition_id(
            F.struct("row", "block", "way"), num_chunks
        )
        return salted.withColumns(
            {"component": F.col("doc_id"), "chunk": chunk, "other_chunk": chunk}
        )

    def _chunk_pairs(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a block, except pairs within its largest ``component``."""
        totals = [F.sum("weight").alias("weight"), F.sum("sets").alias("sets")]
        components = (
            members.withColumn("sets", F.lit(1))
            .groupBy("block", "component")
            .agg(*totals)
        )
        blocks = components.groupBy("block").agg(
            *totals, F.max(F.struct("weight", "sets", "component")).alias("core")
        )
        layouts = blocks.where("sets > core.sets").select(
            "block",
            F.col("core.component").alias("core"),
            self._chunks("core.weight", "core.sets").alias("inner"),
            self._chunks(
                F.expr("weight - core.weight"), F.expr("sets - core.sets")
            ).alias("outer"),
        )
        in_core = F.expr("component = core")
        num_inner = F.col("inner")
        num_outer = F.col("outer")
        key = F.col("row")
        chunk = F.when(
            in_core, num_outer + hash_partition_id(key, num_inner)
        ).otherwise(hash_partition_id(key, num_outer))
        other_chunks = F.sequence(
            F.lit(0), F.when(in_core, num_outer).otherwise(num_outer + num_inner) - 1
        )
        chunked = join_dimension(members, layouts, "block").withColumn("chunk", chunk)
        return chunked.withColumn("other_chunk", F.explode(other_chunks))

    def _links(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        tile_keys = [
            F.least("chunk", "other_chunk").alias("low"),
            F.greatest("chunk", "other_chunk").alias("high"),
        ]
        candidates = sets.where("digest IS NOT NULL").select(
            "row", "n_shingles", "shingles"
        )
        with_shingles = tiles.select(
            "block", *tile_keys, "chunk", "component", "doc_id", "row"
        ).join(candidates, "row")
        return with_shingles.groupBy("block", "low", "high").applyInArrow(
            lambda tile: self._join_tile(tile, spanning),
            "root bigint, member bigint, similarity double",
        )

    def _spanning_links(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        return self._links(tiles, sets, spanning=True).select("member", "root")

    def _join_tile(self, tile: pa.Table, spanning: bool) -> pa.Table:
        """Return the edges between a tile's components, or only a spanning forest if ``spanning`` is set."""
        ids, sizes, chunks = (
            tile[name].to_numpy() for name in ("doc_id", "n_shingles", "chunk")
        )
        components = tile["component"].to_numpy().copy()
        data, offsets = to_bytes_and_offsets(tile["shingles"].combine_chunks())
        shingles = data.view(np.uint64)
        shared_counts = np.diff(offsets) // 8
        set_idx = np.repeat(np.arange(len(ids)), shared_counts)
        prefix_idx = concat_ranges(
            offsets[:-1] // 8, self._prefix_sizes(sizes, shared_counts)
        )

        numerator, denominator = self._ratio
        candidates = np.triu(
            np.minimum.outer(sizes, sizes) * denominator
            >= np.maximum.outer(sizes, sizes) * numerator,
            1,
        )
        if tile["low"][0] != tile["high"][0]:
            candidates &= chunks[:, None] != chunks
        for order in range(self.orders):
            # Sort by set index (high bits), then by hash. The sort is stable, so ties keep the first ordering.
            sort_keys = (
                set_idx << 32
                | (splitmix64(shingles + np.uint64(order)) >> 32).view(np.int64)
                if order
                else set_idx
            )
            prefixes = shingles[np.argsort(sort_keys, kind="stable")[prefix_idx]]
            candidates &= _shared_token_mask(set_idx[prefix_idx], prefixes, len(ids))

        bitsets = _build_token_bitsets(set_idx, shingles, len(ids))
        edges = []
        for row in np.flatnonzero(candidates.any(axis=1)):
            other_rows = np.flatnonzero(
                candidates[row] & (components != components[row])
            )
            overlaps = np.bitwise_count(bitsets[other_rows] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            union_sizes = sizes[row] + sizes[other_rows] - overlaps
            is_match = overlaps * denominator >= union_sizes * numerator
            for other, similarity in zip(
                other_rows[is_match], (overlaps / union_sizes)[is_match]
            ):
                if components[other] != components[row]:
                    edges.append(
                        dict(
                            zip(
                                _EDGE_SCHEMA.names,
                                (*sorted((ids[row], ids[other])), similarity),
                            )
                        )
                    )
                    if spanning:
                        components[components == components[other]] = components[row]
        return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _unit_counts(shard: pa.Table) -> np.ndarray:
    return np.ones(shard.num_rows, np.int64)


def _extract_shingles(width: int, texts: pa.Array) -> NgramOccurrences:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    keys = rolling_hashes(
        words.hashes(),
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    offsets = sizes_to_offsets(shingle_counts)
    for text_keys in np.split(keys, offsets[1:-1]):
        text_keys.sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[offsets] = True
    keys = keys[is_first[:-1]]
    return NgramOccurrences(
        keys, (keys >> 32).astype(np.uint32), segment_sums(is_first[:-1], offsets)
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate sets, each with its smallest id as ``root``, and edges from duplicates to roots."""
    candidates = sets.where("digest IS NOT NULL")
    agg_exprs = [
        F.min("doc_id").alias("root"),
        *(F.first(name).alias(name) for name in ("n_shingles", "prefix")),
    ]
    distinct_sets = materialize(
        candidates.groupBy("digest").agg(F.min("row").alias("row"), *agg_exprs),
        "distinct-sets",
    )
    with_roots = join_dimension(
        candidates.select("digest", "doc_id"),
        distinct_sets.select("digest", "root"),
        "digest",
    )
    return distinct_sets, with_roots.where("root < doc_id").select(
        F.col("doc_id").alias("member"), "root"
    )


def _assign_blocks(distinct_sets: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row`` and ``weight`` per set and ``block``, with ``block_sets`` and ``block_weight``."""
    weight = (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    postings = distinct_sets.select(
        F.explode("prefix").alias("shingle"),
        F.col("root").alias("doc_id"),
        "row",
        weight,
    )
    agg_exprs = [
        F.min(F.struct("doc_id", "row")).alias("first"),
        F.max("doc_id").alias("last"),
    ]
    blocks = postings.groupBy("shingle").agg(*agg_exprs).where("first.doc_id < last")
    members = join_dimension(
        postings, blocks.selectExpr("shingle", "first.row AS block"), "shingle"
    )
    members = materialize(members.drop("shingle").distinct(), "blocks")
    sizes = members.groupBy("block").agg(
        F.count("*").alias("block_sets"), F.sum("weight").alias("block_weight")
    )
    return join_dimension(members, sizes, "block")


def _build_bit_matrix(
    rows: np.ndarray, cols: np.ndarray, height: int, width: int
) -> np.ndarray:
    """Build a bit matrix, packed into 64-bit words, with the given cells set. The cells must be distinct."""
    words_per_row = width // 64 + 1
    matrix = np.zeros(height * words_per_row, "<u8")
    np.add.at(
        matrix,
        rows * words_per_row + (cols >> 6),
        np.uint64(1) << (cols & 63).astype(np.uint64),
    )
    return matrix.reshape(height, words_per_row)


def _shared_token_mask(
    set_idx: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that share a token. Every set must be non-empty."""
    unique_tokens, codes = np.unique(tokens, return_inverse=True)
    postings = _build_bit_matrix(codes, set_idx, len(unique_tokens), num_sets)
    packed_mask = np.bitwise_or.reduceat(
        postings[codes], np.searchsorted(set_idx, np.arange(num_sets))
    )
    return np.unpackbits(
        packed_mask.view(np.uint8), axis=1, count=num_sets, bitorder="little"
    ).view(bool)


def _build_token_bitsets(
    set_idx: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Encode each set's tokens as a bitset. Tokens unique to one set can't add to an overlap and are omitted."""
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = token_counts[codes] > 1
    shared_ranks = np.cumsum(token_counts > 1)
    return _build_bit_matrix(
        set_idx[is_shared],
        shared_ranks[codes[is_shared]] - 1,
        num_sets,
        int(shared_ranks[-1]),
    )
