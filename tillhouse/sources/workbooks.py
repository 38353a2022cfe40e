"""Read a named sheet from multiple Excel workbooks in parallel."""

import zlib
from collections.abc import Iterator, Mapping
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import repartition_small_input
from tillhouse.sources import xlsx
from tillhouse.sources.objects import ObjectSource, read_objects

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Exceptions raised when parsing a corrupt, encrypted or non-XLSX file.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_excel(
    spark: SparkSession,
    source: ObjectSource,
    sheet_name: str,
    headers: Mapping[str, str],
) -> DataFrame:
    """Read ``sheet_name`` from every .xlsx workbook in a directory or object table, with cell values as strings.

    ``headers`` maps each output column to its header in the sheet's first row. The result contains ``object_key``,
    a 1-based ``record_no``, the mapped columns and ``problem``, which is null on success. A workbook that is
    unreadable or lacks the sheet produces a single row with the error in ``problem``. Each task holds one sheet in
    memory at a time, which the format limits to 2**20 rows.
    """
    header_names = list(headers.values())

    def read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for object_key, body in zip(*batch.columns):
                records, error_message = [None], None
                try:
                    records = list(
                        xlsx.iter_sheet_records(body.as_py(), sheet_name, header_names)
                    )
                except xlsx.MissingSheetError:
                    error_message = f"No sheet named {sheet_name}"
                except _CORRUPT_WORKBOOK_ERRORS as error:
                    error_message = f"Unreadable workbook: {error}"
                yield pa.record_batch(
                    {
                        "object_key": pa.array(
                            [object_key.as_py()] * len(records), pa.string()
                        ),
                        "record_no": pa.array(
                            [None] if error_message else range(1, len(records) + 1),
                            pa.int64(),
                        ),
                        "cells": pa.array(records, pa.list_(pa.string())),
                        "problem": pa.array(
                            [error_message] * len(records), pa.string()
                        ),
                    }
                )

    files_df = read_objects(spark, source, suffixes=".xlsx")
    files_df = repartition_small_input(files_df, "object_key").select(
        "object_key", "body"
    )
    df = files_df.mapInArrow(
        read_sheets,
        "object_key string, record_no bigint, cells array<string>, problem string",
    )
    columns = (F.col("cells")[index].alias(name) for index, name in enumerate(headers))
    return df.select("object_key", "record_no", *columns, "problem")
