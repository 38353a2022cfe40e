"""Compute a corpus-wide aggregate per n-gram and join it back to every occurrence.

With one row per occurrence, the aggregation and join would shuffle many times the size of the text. Instead:

1. Documents are partitioned into shards of bounded size. Each shard pre-aggregates to one entry per n-gram, so even
   the most frequent n-gram costs one entry per shard, and packs the entries into one binary value per hash bucket.
2. Each bucket aggregates the entries from all shards and responds to each shard in request order.
3. Each shard recomputes its entries and matches the responses to them by position.

Neither positions nor response keys are shuffled. The text is shuffled once, because Spark reuses that exchange.

There are as many buckets as shards. To avoid tiny payloads when there are millions of them, the aggregation becomes
multi-level: a bucket that covers only a subset of shards sends requests to the next level, just as a shard does.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.dealing import WeightedPartitioner
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.text import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    iter_text_batches,
)
from tillhouse.runtime import get_shuffle_partitions

_REQUEST_SCHEMA = "shard int, asker int, keys binary, routes binary, values binary"
_RESPONSE_SCHEMA = "shard int, asker int, changes binary"
# Minimum shard size when distributing a small corpus across all cores.
_MIN_SHARD_BYTES = 2**18
# Fixed per-row overhead, so that empty documents also count toward shard size.
_ROW_BYTES = 64


class ShardingConfig(NamedTuple):
    """Target text size (``text_bytes``) and maximum destination buckets (``fan_out``) per shard.

    Neither affects results. A task needs about 20x a shard's text in memory. Each extra level reshuffles all entries.
    """

    text_bytes: int = 6 * 2**20
    fan_out: int = 2**14


class NgramOccurrences(NamedTuple):
    """The n-grams of a batch, flattened in row order. ``routes`` are additional 32-bit hashes used for bucketing."""

    keys: np.ndarray
    routes: np.ndarray
    per_row: np.ndarray


ShardReader = Callable[[pa.Table], tuple[pa.Table, NgramOccurrences, np.ndarray]]
ShardFinalizer = Callable[[pa.Table, NgramOccurrences, np.ndarray], pa.Table]


@dataclass(frozen=True)
class CorpusAggregation:
    """Aggregates each document's ``value`` over its n-gram ``occurrences`` with ``combine``, starting at ``identity``.

    Keys are truncated to ``key_type`` for the shuffle. N-grams with the same bucket and truncated key count as one.
    """

    occurrences: Callable[[pa.Array], NgramOccurrences]
    value: Callable[[pa.Table], np.ndarray]
    combine: np.ufunc
    identity: int
    key_type: type

    def apply(
        self,
        docs: DataFrame,
        finalize: ShardFinalizer,
        schema: StructType | str,
        sharding: ShardingConfig,
    ) -> DataFrame:
        """Run the aggregation and apply ``finalize`` to each shard's documents, occurrences and per-occurrence totals.

        ``docs`` must be deterministic, producing the same rows on every evaluation.
        """
        ship_library(docs.sparkSession)
        # File size is a poor estimate of text size when many documents are duplicates.
        row_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES
        partitioner = WeightedPartitioner(
            docs, "doc_id", row_bytes, sharding.text_bytes
        )
        total_bytes = partitioner.total
        cores = docs.sparkSession.sparkContext.defaultParallelism
        min_shards = max(
            1 + total_bytes // sharding.text_bytes,
            min(cores, total_bytes // _MIN_SHARD_BYTES),
        )
        levels = max(math.ceil(math.log(min_shards, sharding.fan_out)), 1)
        fan_out = math.ceil(min_shards ** (1 / levels))
        first_level = _AggregationLevel(
            self,
            self._read_documents,
            finalize,
            schema,
            fan_out**levels,
            fan_out,
            unit=1,
        )
        return first_level.run(partitioner.dealt("shard", first_level.shards))

    def reduce(
        self, found: NgramOccurrences, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's n-gram code, assigned in order of first appearance, and the total per n-gram."""
        codes, unique_keys = pd.factorize(
            found.keys + (found.routes.astype(np.uint64) << 32)
        )
        totals = np.full(len(unique_keys), self.identity, np.int64)
        self.combine.at(totals, codes, values)
        return codes, totals

    def _read_documents(
        self, shard: pa.Table
    ) -> tuple[pa.Table, NgramOccurrences, np.ndarray]:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        batches = map(
            self.occurrences, iter_text_batches(shard["text"].combine_chunks())
        )
        found = NgramOccurrences(*map(np.concatenate, zip(*batches)))
        return shard, found, np.repeat(self.value(shard), found.per_row)


@dataclass(frozen=True)
class _AggregationLevel:
    """One level of the aggregation, over rows grouped by the ``shard`` column.

    ``read`` sorts a group deterministically, regardless of arrival order, and returns its occurrences and their
    values. An n-gram's destination bucket ID is the requesting group's ID in base ``fan_out``, with the digit at place
    value ``unit`` taken from the n-gram's route. After the last digit, all entries for that n-gram are co-located.
    """

    total: CorpusAggregation
    read: ShardReader
    finish: ShardFinalizer
    schema: StructType | str
    shards: int
    fan_out: int
    unit: int

    def run(self, df: DataFrame) -> DataFrame:
        num_partitions = min(self.shards, 4 * get_shuffle_partitions(df))
        groups = df.repartition(num_partitions, "shard").groupBy("shard")
        if self.unit == self.shards:
            return groups.applyInArrow(
                lambda group: self._conclude(group, None), self.schema
            )
        unit = self.unit * self.fan_out
        next_level = replace(
            self,
            read=self._read_questions,
            finish=_build_responses,
            schema=_RESPONSE_SCHEMA,
            unit=unit,
        )
        responses = next_level.run(
            groups.applyInArrow(lambda group: self._ask(group), _REQUEST_SCHEMA)
        )
        cogrouped = groups.cogroup(
            responses.repartition(num_partitions, "asker").groupBy("asker")
        )
        return cogrouped.applyInArrow(
            lambda group, responses: self._conclude(group, responses), self.schema
        )

    def _ask(self, group: pa.Table) -> pa.Table:
        _, found, values = self.read(group)
        codes, totals = self.total.reduce(found, values)
        order, occurrence_indices, sizes = self._by_bucket(found, codes, len(totals))
        shard_id = group["shard"][0].as_py()
        digits = np.flatnonzero(sizes)
        offsets = sizes_to_offsets(sizes[sizes > 0])
        needs_routes = self.unit * self.fan_out < self.shards
        return pa.table(
            {
                "shard": (
                    shard_id
                    + (digits - shard_id // self.unit % self.fan_out) * self.unit
                ).astype(np.int32),
                "asker": np.full(len(digits), shard_id, np.int32),
                "keys": to_binary_array(
                    found.keys[occurrence_indices].astype(self.total.key_type), offsets
                ),
                "routes": to_binary_array(
                    found.routes[occurrence_indices] % self.shards,
                    offsets * needs_routes,
                ),
                "values": to_binary_array(totals[order], offsets),
            }
        )

    def _conclude(self, group: pa.Table, responses: pa.Table | None) -> pa.Table:
        group, found, values = self.read(group)
        codes, totals = self.total.reduce(found, values)
        if responses is not None:
            order, _, _ = self._by_bucket(found, codes, len(totals))
            totals[order] += _unpack_binary(
                responses.sort_by("shard")["changes"], np.int64
            )
        return self.finish(group, found, totals[codes])

    def _by_bucket(
        self, found: NgramOccurrences, codes: np.ndarray, num_ngrams: int
    ) -> tuple[np.ndarray, ...]:
        """Return the n-gram codes sorted by bucket, one occurrence index per n-gram, and the bucket sizes."""
        occurrence_indices = np.zeros(num_ngrams, np.int64)
        occurrence_indices[codes] = np.arange(len(codes))
        digits = (found.routes[occurrence_indices] // self.unit % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(digits, kind="stable")
        return order, occurrence_indices[order], np.bincount(digits)

    def _read_questions(
        self, questions: pa.Table
    ) -> tuple[pa.Table, NgramOccurrences, np.ndarray]:
        questions = questions.sort_by("asker")
        keys = _unpack_binary(questions["keys"], self.total.key_type)
        routes = _unpack_binary(questions["routes"], np.uint32)
        sizes = pc.binary_length(questions["keys"]).to_numpy() // keys.itemsize
        # Requests to the last level omit routes, since they are identical within a bucket.
        found = NgramOccurrences(keys, np.resize(routes, len(keys)), sizes)
        return questions, found, _unpack_binary(questions["values"], np.int64)


def _build_responses(
    questions: pa.Table, found: NgramOccurrences, totals: np.ndarray
) -> pa.Table:
    """Encode totals as deltas from the request values. Most deltas are zero, so they compress very well."""
    deltas = to_binary_array(
        totals - _unpack_binary(questions["values"], np.int64),
        sizes_to_offsets(found.per_row),
    )
    return questions.select(["shard", "asker"]).append_column("changes", deltas)


def _unpack_binary(payloads: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return to_bytes_and_offsets(payloads.combine_chunks())[0].view(dtype)
