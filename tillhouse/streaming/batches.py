"""File streaming sources and exactly-once micro-batch processing.

On restart, Spark replays the uncommitted micro-batch with the same batch number. Jobs write their tables under that
number and tables skip batches they have already committed, so no data is lost or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import materialized
from tillhouse.sources.folder_walk import FILE_LISTING, walk_folder
from tillhouse.sources.folders import escape_glob
from tillhouse.sources.tables import BATCH_NO, AppendTable
from tillhouse.specs import TableSpec


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the schema of ``spec``."""
    # The file source accepts a single file only when its path is a glob pattern.
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(spec.ddl)
        .options(**options)
        .parquet(f"{parent}{separator}{{{basename}}}")
    )


def read_file_listing_stream(
    spark: SparkSession, folder: str, prefix: str, target: str
) -> DataFrame:
    """Stream the listing of files under ``prefix`` in ``folder``, emitting each object key once.

    Spark's file source skips empty files, hidden files and files with old modification times. To include them, each
    call lists the prefix and appends new files to a log in ``target``, which the stream reads. Files must be
    published atomically, for example by a rename.
    """
    file_log = AppendTable(spark, target, FILE_LISTING.extended("arrivals"))
    new_df = materialized(
        walk_folder(spark, folder, prefix).join(
            file_log.read(), "object_key", "left_anti"
        ),
        "arrivals",
    )
    if not new_df.isEmpty():
        file_log.append(new_df)
    return spark.readStream.schema(FILE_LISTING.ddl).parquet(
        f"{escape_glob(file_log.path)}/{BATCH_NO}=*"
    )


def for_each_batch(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its 1-based batch number.

    Checkpoints are stored under ``target``. By default, the query processes all available data and stops. Set
    ``every`` to a trigger interval, such as '5 minutes', to keep it running.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/stream_progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    ).start()
