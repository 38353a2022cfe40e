"""Manifest-tracked files written directly by tasks, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of one attempt per
task as the folder's manifest, and readers use only the files listed there. A lost executor may leave orphaned files,
but readers never see partial or duplicate ones. File I/O goes through Arrow's filesystem API.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.tasks import ship_library
from tillhouse.sources.folders import arrow_location, escape_glob, list_matching_paths

_BUFFER_BYTES = 2**20


class FileSet:
    """A folder with files in ``data`` and their manifest in ``manifest-RUN``. Serializable for use in tasks."""

    def __init__(self, spark: SparkSession, folder: str, manifest_schema: str):
        ship_library(spark)
        self._folder = folder
        self._schema = manifest_schema
        self._data = arrow_location(spark, f"{folder}/data")

    def write(
        self, df: DataFrame, write_files: Callable[[Iterator], Iterator[pa.RecordBatch]]
    ) -> DataFrame:
        """Write each partition with ``write_files``, which yields manifest rows. Fails if committed output exists."""
        if self._finished(df.sparkSession):
            raise FileExistsError(f"{self._folder} holds an earlier output")
        df.mapInArrow(write_files, self._schema).write.parquet(
            f"{self._folder}/manifest-{uuid.uuid4().hex}"
        )
        return self.manifest(df.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest of the committed run."""
        if not (markers := self._finished(spark)):
            raise FileNotFoundError(f"{self._folder} holds no finished output")
        return spark.read.schema(self._schema).parquet(
            escape_glob(markers[0].removesuffix("/_SUCCESS"))
        )

    def _finished(self, spark: SparkSession) -> list[str]:
        return list_matching_paths(spark, self._folder, "manifest-*/_SUCCESS")

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        fs, root = FileSystem.from_uri(self._data)
        fs.create_dir(root)
        return fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, root = FileSystem.from_uri(self._data)
        return fs.open_input_file(f"{root}/{name}")


def new_file_name(suffix: str) -> str:
    """Generate a unique file name for the current task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}{suffix}"


def iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dictionaries, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Buffer dictionaries into Arrow batches, flushing when the binary ``payload_col`` reaches a few megabytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_col]) + 512
        if buffered_bytes >= 4 * _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
