"""Helpers for building small test inputs and inspecting results."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.retail import LAKE_OBJECTS
from tillhouse.specs import TableSpec

NOW = datetime(2026, 2, 1, 6, 30)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def at(day: int, hour: int = 0) -> datetime:
    """Return a timestamp for the given day and hour in January 2025."""
    return datetime(2025, 1, day, hour)


def table(spark: SparkSession, schema: str | TableSpec, rows: list[tuple]) -> DataFrame:
    """Create a local DataFrame that has size statistics, as a stored table does."""
    spark_schema = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_lake_objects_df(spark: SparkSession, bodies: dict[str, bytes]) -> DataFrame:
    return table(
        spark, LAKE_OBJECTS, [(key, NOW, body) for key, body in bodies.items()]
    )


def read_csv_rows(folder: str) -> list[dict]:
    """Read a directory's CSV files in filename order without Spark, as an external consumer would."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[column] for row in df.collect()]
