"""Recursively list and read files, including the empty and hidden ones that Spark's file source skips.

Executors list and read the files through Arrow file systems, which take credentials from the executor environment
rather than the Hadoop configuration. Filter the listing first, then load the contents of the remaining files.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.profiling import union_all
from tillhouse.runtime import materialized, get_shuffle_partitions
from tillhouse.sources.folders import arrow_location
from tillhouse.specs import TableSpec, fields

FILE_LISTING = TableSpec(
    "listing",
    fields(object_key="string", modified_at="timestamp_ntz", size_bytes="bigint"),
)
# A task emits a batch once its buffered file contents reach this size.
_BATCH_BYTES = 2**22
_TIMESTAMP_TYPE = pa.timestamp("us")


def walk_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """List the ``object_key``, ``modified_at`` (UTC) and ``size_bytes`` of all files whose key starts with ``prefix``.

    Folders are listed breadth-first and in parallel, starting from the deepest folder in the prefix.
    """
    location = arrow_location(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            for parent in batch["object_key"].to_pylist():
                entries = file_system.get_file_info(
                    FileSelector(f"{root}/{parent}".rstrip("/"), allow_not_found=True)
                )
                yield pa.record_batch(
                    {
                        "object_key": pa.array(
                            [entry.path.removeprefix(f"{root}/") for entry in entries],
                            pa.string(),
                        ),
                        "modified_at": pa.array(
                            [
                                entry.mtime_ns and entry.mtime_ns // 1000
                                for entry in entries
                            ],
                            _TIMESTAMP_TYPE,
                        ),
                        "size_bytes": pa.array(
                            [entry.size for entry in entries], pa.int64()
                        ),
                        "is_file": pa.array(
                            [entry.is_file for entry in entries], pa.bool_()
                        ),
                    }
                )

    levels, parent_count = [], 1
    parents = spark.range(1, numPartitions=1).select(
        F.lit(prefix.rpartition("/")[0]).alias("object_key")
    )
    while parent_count:
        # Keys are small but expensive to list, so the partition count must not depend on data size.
        repartitioned_df = (
            parents.repartition(
                min(parent_count, get_shuffle_partitions(parents)), "object_key"
            )
            if parent_count > 1
            else parents
        )
        children = repartitioned_df.mapInArrow(
            list_children, f"{FILE_LISTING.ddl}, is_file boolean"
        )
        levels.append(
            materialized(
                children.where(F.col("object_key").startswith(prefix)), "listing"
            )
        )
        parents = levels[-1].where("NOT is_file").select("object_key")
        parent_count = parents.count()
    return union_all(levels).where("is_file").drop("is_file")


def with_bodies(listing: DataFrame, folder: str) -> DataFrame:
    """Add each file's bytes to a ``walk_folder`` listing as a ``body`` column."""
    spark = listing.sparkSession
    location = arrow_location(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(location)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for files_read, key in enumerate(batch["object_key"].to_pylist(), start=1):
                with file_system.open_input_stream(
                    f"{root}/{key}", compression=None
                ) as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == batch.num_rows:
                    entries = batch.take(
                        list(range(files_read - len(bodies), files_read))
                    )
                    yield entries.append_column("body", pa.array(bodies, pa.binary()))
                    bodies, buffered_bytes = [], 0

    repartitioned_df = listing.select(*FILE_LISTING.columns).repartition(
        spark.sparkContext.defaultParallelism, "object_key"
    )
    return repartitioned_df.mapInArrow(read_files, f"{FILE_LISTING.ddl}, body binary")
