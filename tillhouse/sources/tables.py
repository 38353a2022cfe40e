"""Batch-loaded Parquet tables that remain readable after a partial write.

Each batch is written to its own ``batch_no=N`` partition and is committed once Spark writes its ``_SUCCESS`` marker.
Committed batches are immutable, and rewriting one is a no-op. A job that writes several tables under the same batch
number is therefore safe to retry. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import fits_broadcast, anti_join_null_safe
from tillhouse.runtime import materialized
from tillhouse.sources.folders import (
    escape_glob,
    list_matching_paths,
    create_overwrite_writer,
)
from tillhouse.specs import TableSpec, fields

BATCH_NO, KEY_RANGE = "batch_no", "key_range"
_CHANGED, _DELETED = "_changed", "is_deleted"


def key_range(spec: TableSpec) -> Column:
    """Return the range partition ID for each row's ``spec.ranged_by`` value.

    Dates are partitioned by month. Integer ranges span 65,536 values or about 0.1% of the key's magnitude, whichever
    is larger. This keeps the partition count in the thousands, even for very large tables or sparse keys.
    """
    if spec.ranged_by is None:
        return F.lit(0)
    range_col = quoted(spec.ranged_by)
    if spec.fields[spec.columns.index(spec.ranged_by)].data_type == "date":
        return F.expr(f"coalesce(year({range_col}) * 100 + month({range_col}), 0)")
    low_bits = f"greatest(int(log2(abs(double({range_col})))) - 9, 16)"
    return F.expr(
        f"coalesce(shiftleft(shiftright(bigint({range_col}), {low_bits}), {low_bits}), 0)"
    )


def _collect_range_ids(rows: DataFrame, spec: TableSpec) -> list[int]:
    return [
        range_id for (range_id,) in rows.select(key_range(spec)).distinct().collect()
    ]


class AppendTable:
    """An append-only table. Reads before the first commit return an empty DataFrame with the declared schema."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        range_cols = {KEY_RANGE: "bigint"} if spec.ranged_by else {}
        self._stored = spec.extended(
            spec.name,
            *fields(**range_cols),
            partition_by=(*range_cols, *spec.partition_by),
        )

    @property
    def layout(self) -> TableSpec:
        """The physical table spec, including all partition columns."""
        partition_cols = (BATCH_NO, *self._stored.partition_by)
        return self._stored.extended(
            self.spec.name, *fields(batch_no="bigint"), partition_by=partition_cols
        )

    def batches(self, through: int | None = None) -> list[int]:
        """Return committed batch numbers in ascending order, up to and including ``through``."""
        markers = list_matching_paths(self.spark, self.path, f"{BATCH_NO}=*/_SUCCESS")
        batch_numbers = (
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_no
            for batch_no in batch_numbers
            if through is None or batch_no <= through
        )

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return bool(
            list_matching_paths(self.spark, self.batch_path(batch_no), "_SUCCESS")
        )

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 1 for a new table."""
        return max(self.batches(), default=0) + 1

    def batch_path(self, batch_no: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/{BATCH_NO}={batch_no}"

    def partitions(self, through: int | None = None) -> dict[tuple[str, ...], str]:
        """Return committed partition paths, oldest first, keyed by their ``layout.partition_by`` values."""
        partition_cols = self.layout.partition_by
        committed = set(self.batches(through))
        paths = {
            tuple(
                segment.partition("=")[2]
                for segment in path.split("/")[-len(partition_cols) :]
            ): path
            for path in list_matching_paths(
                self.spark, self.path, "/".join(f"{name}=*" for name in partition_cols)
            )
        }
        return {
            key: paths[key]
            for key in sorted(paths, key=lambda key: int(key[0]))
            if int(key[0]) in committed
        }

    def append(self, rows: DataFrame, batch_no: int | None = None) -> int:
        """Write ``rows`` as the given or next batch, unless it is already committed. Return the batch number."""
        batch_no = self.next_batch() if batch_no is None else batch_no
        if not self.has_batch(batch_no):
            ranged_df = (
                rows.withColumn(KEY_RANGE, key_range(self.spec))
                if self.spec.ranged_by
                else rows
            )
            df = self._stored.conform(ranged_df)
            partition_cols = self._stored.partition_by
            # Rebalance on the partition columns to avoid small files and split skewed partitions.
            writer = create_overwrite_writer(
                df.hint("rebalance", *partition_cols) if partition_cols else df,
                self.batch_path(batch_no),
            )
            writer = writer.partitionBy(*partition_cols).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self.batch_path(batch_no))
        return batch_no

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of batch ``through``."""
        return self.read_numbered(self.batches(through)).drop(BATCH_NO)

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the key ranges in ``batch_df`` unless it is small enough to broadcast."""
        df = self.scan([self.batch_path(batch_no) for batch_no in self.batches()])
        if not fits_broadcast(df):
            df = df.where(
                F.col(KEY_RANGE).isin(_collect_range_ids(batch_df, self.spec))
            )
        return self.spec.conform(df)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows appended by one batch. The result is empty if the batch is not committed."""
        return self.read_numbered([batch_no] if self.has_batch(batch_no) else []).drop(
            BATCH_NO
        )

    def newest_first(self) -> Iterator[DataFrame]:
        """Iterate over the committed batches, newest first."""
        return (self.read_numbered([batch_no]) for batch_no in reversed(self.batches()))

    def read_numbered(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches (all by default), including the ``batch_no`` column."""
        paths = [
            self.batch_path(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        return self.spec.conform(self.scan(paths), BATCH_NO)

    def scan(self, paths: Collection[str]) -> DataFrame:
        """Read the given partition paths using the ``layout`` schema."""
        if not paths:
            return self.layout.empty(self.spark)
        return (
            self.spark.read.schema(self.layout.ddl)
            .option("basePath", self.path)
            .parquet(*map(escape_glob, paths))
        )


class UpsertTable:
    """A copy-on-write table with one row per primary key, supporting upserts and deletes.

    Each batch rewrites only the affected key ranges. A snapshot consists of the latest version of each range, so
    reads are plain scans. A row's ``spec.ranged_by`` value must never change.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        if not spec.primary_key:
            raise ValueError(f"{spec.name} needs a primary key to be merged into")
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        partition_fields = fields(batch_no="bigint", key_range="bigint")
        self.layout = spec.extended(
            spec.name, *partition_fields, partition_by=(BATCH_NO, KEY_RANGE)
        )
        # Tombstones go in a sibling partition, so a range's new version is visible even if it has no live rows.
        metadata_fields = fields(
            **{_CHANGED: "boolean", KEY_RANGE: "bigint", _DELETED: "boolean"}
        )
        versions_spec = spec.extended(
            "versions",
            *metadata_fields,
            partition_by=(KEY_RANGE, _DELETED),
            ranged_by=None,
        )
        self._versions = AppendTable(spark, self.path, versions_spec)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return self._versions.has_batch(batch_no)

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 1 for a new table."""
        return self._versions.next_batch()

    def partitions(self, through: int | None = None) -> dict[tuple[str, ...], str]:
        """Return the snapshot's partition paths, keyed by batch number and key range."""
        paths = self._versions.partitions(through)
        latest_batch_by_range = {range_id: batch_no for batch_no, range_id, _ in paths}
        live_keys = (
            (batch_no, range_id, "false")
            for range_id, batch_no in latest_batch_by_range.items()
        )
        return {key[:2]: paths[key] for key in live_keys if key in paths}

    def merge(
        self,
        rows: DataFrame,
        batch_no: int | None = None,
        delete_when: Column | None = None,
    ) -> int:
        """Upsert ``rows``, treating those that match ``delete_when`` as deletes, and return the batch number.

        The input must have one row per primary key. This is a no-op if the batch is already committed.
        """
        batch_no = self.next_batch() if batch_no is None else batch_no
        if self.has_batch(batch_no):
            return batch_no
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        df = self.spec.conform(
            rows.withColumns({_CHANGED: F.lit(True), _DELETED: is_deleted}),
            _CHANGED,
            _DELETED,
        )
        if self.next_batch() > 1:
            changes_df = materialized(df, "changes")
            unchanged_df = anti_join_null_safe(
                self._read_ranges(changes_df), changes_df, self.spec.primary_key
            )
            df = changes_df.unionByName(
                unchanged_df.withColumns(
                    dict.fromkeys((_CHANGED, _DELETED), F.lit(False))
                )
            )
        return self._versions.append(
            df.withColumn(KEY_RANGE, key_range(self.spec)), batch_no
        )

    def replace(self, rows: DataFrame) -> int:
        """Replace the table's contents with ``rows`` and return the batch number."""
        deleted_df = anti_join_null_safe(
            self.read(), rows, self.spec.primary_key
        ).withColumn("_gone", F.lit(True))
        changes_df = self.spec.conform(rows).unionByName(
            deleted_df, allowMissingColumns=True
        )
        return self.merge(changes_df, delete_when=F.col("_gone"))

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of batch ``through``."""
        return self.spec.conform(self._versions.scan(self.partitions(through).values()))

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the key ranges in ``batch_df`` unless it is small enough to broadcast."""
        df = self.read()
        return df if fits_broadcast(df) else self._read_ranges(batch_df)

    def read_batch(self, batch_no: int, with_deleted: bool = False) -> DataFrame:
        """Read the rows upserted by one batch, including its tombstones if ``with_deleted`` is set."""
        changes_df = self._versions.read_batch(batch_no).where(_CHANGED)
        return self.spec.conform(
            changes_df if with_deleted else changes_df.where(~F.col(_DELETED))
        )

    def superseded_paths(self) -> list[str]:
        """Return paths the current snapshot no longer references. A retention policy may expire them in this order."""
        live_paths = set(self.partitions().values())
        last_batch = self.next_batch() - 1
        return [
            path
            for path in self._versions.partitions(through=last_batch - 1).values()
            if path not in live_paths
        ]

    def _read_ranges(self, batch_df: DataFrame) -> DataFrame:
        affected_ranges = set(_collect_range_ids(batch_df, self.spec))
        paths = [
            path
            for (_, range_id), path in self.partitions().items()
            if int(range_id) in affected_ranges
        ]
        return self.spec.conform(self._versions.scan(paths))
