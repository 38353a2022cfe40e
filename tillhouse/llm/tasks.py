"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.text import TEXT_BATCH_BYTES, iter_text_batches
from tillhouse.runtime import materialized, new_workspace
from tillhouse.sources.folders import qualified_uri, write_file

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors. If it was loaded from an archive, it is treated as already shipped."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = qualified_uri(spark, f"{new_workspace(spark, 'library')}.zip")
        write_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession,
    compute_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute_fn`` on size-limited batches of texts, returning one result per text."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(compute_fn, iter_text_batches(texts, batch_bytes))

    # Marked nondeterministic only to stop Spark from duplicating the UDF call in each filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up the shuffle files of each write in this block as soon as that write completes."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialized(df, label)


def hash_partition_id(key: Column, num_partitions: Column | int) -> Column:
    """Hash ``key`` to an id in ``[0, num_partitions)``, so that a retried task assigns rows to the same partitions."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def split_binary(value: Column | str, chunk_size: int) -> Column:
    """Split a binary value into an array of ``chunk_size``-byte chunks.

    The last chunk may be shorter, and an empty value produces one empty chunk.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(chunk_size)
        )
        return F.transform(starts, lambda start: F.substring(data, start, chunk_size))

    # Bind the value to a lambda argument, because a column is copied out of its row on every read.
    return F.transform(F.array(value), split_into_chunks)[0]
