"""Helpers for inspecting paths on any Spark-supported file system and safely overwriting job output."""

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches everything Spark writes to an output folder: data files, markers, checksums, staging and partition folders.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    return any(status.isFile() for status in _glob(spark, escape_glob(path)))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_location(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a location that tasks can open through Arrow file systems."""
    return re.sub("^s3a:", "s3:", qualified_uri(spark, path).removeprefix("file:"))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if ``path`` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(content)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if the folder doesn't exist."""
    return [
        status.getPath().toString()
        for status in _glob(spark, f"{escape_glob(folder)}/{pattern}")
    ]


def validate_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if overwriting ``target`` would delete ``source``."""
    if f"{qualified_uri(spark, source)}/".startswith(
        f"{qualified_uri(spark, target)}/"
    ):
        raise ValueError(f"The source {source} lies in the target {target}")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the output at ``path``.

    Raises ``FileExistsError`` if the path contains anything other than Spark output, so that a mistyped target
    doesn't delete unrelated files.
    """
    spark = df.sparkSession
    escaped_path = escape_glob(path)
    entry_count = len(_glob(spark, f"{escaped_path}/*"))
    if is_file(spark, path) or (
        entry_count
        and entry_count > len(_glob(spark, f"{escaped_path}/{_SPARK_OUTPUT_GLOB}"))
    ):
        raise FileExistsError(
            f"{path} is not just an earlier output, so it won't be replaced"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored table."""
    create_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
