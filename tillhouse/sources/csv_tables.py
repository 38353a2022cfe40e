"""Read and write CSV tables whose files share one header, using Spark's built-in CSV source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.columns import column
from tillhouse.functions.parsing import (
    NULL_MARKERS,
    is_decimal_string,
    null_if_marker,
    parse_as,
    parse_integer,
)
from tillhouse.sources.folders import escape_glob, create_overwrite_writer

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a non-empty nullValue, Spark reads an unquoted empty field as null and a quoted one as an empty string.
_NULL_SENTINEL = "\0null\0"
# Limits within which a decimal and a double are guaranteed not to lose precision.
_DECIMAL_DIGITS = 38
_DOUBLE_DIGITS = 15
_DOUBLE_EXPONENT = 307


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_words: Sequence[str] = NULL_MARKERS,
    position: str | None = None,
    multiline: bool = False,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV files with a header, converting ``null_words`` to nulls.

    Without a ``schema``, columns are read as strings. ``infer_types`` then uses one extra scan to find those that
    convert losslessly to boolean, bigint, decimal or, for scientific notation, double.
    ``position`` names an extra column that sorts the rows in file order.
    ``multiline`` allows line breaks in quoted fields, but prevents splitting a file across tasks.
    """
    df = spark.read.csv(
        path, schema=schema, multiLine=multiline, enforceSchema=False, **_CSV_OPTIONS
    )
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if position:
        row_id = F.monotonically_increasing_id().alias("place")
        df = df.withColumn(
            position,
            F.struct("_metadata.file_path", "_metadata.file_block_start", row_id),
        )
    df = df.withColumns(
        {name: null_if_marker(name, null_words) for name in string_columns}
    )
    return (
        _with_inferred_types(df, string_columns)
        if infer_types and schema is None
        else df
    )


def _with_inferred_types(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    column_stats = (
        df.agg(*map(_type_inference_stats, map(column, column_names))).first()
        if column_names
        else ()
    )
    inferred_types = {
        name: _infer_narrowest_type(**stats.asDict())
        for name, stats in zip(column_names, column_stats)
    }
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in inferred_types.items()}
    )


def _type_inference_stats(text: Column) -> Column:
    """Aggregate a string column into a struct of type inference statistics. All fields are null for empty input."""
    unsigned = F.ltrim(F.trim(text), F.lit("+-"))
    whole_digits = F.length(F.substring_index(unsigned, ".", 1))
    has_exponent = F.lower(unsigned).contains("e")
    abs_exponent = F.abs(
        F.substring_index(F.lower(unsigned), "e", -1).try_cast("double")
    )
    return F.struct(
        F.bool_and(F.lower(text).isin("true", "false")).alias("booleans"),
        # Leading zeros indicate an identifier and would be lost in a numeric cast.
        F.bool_and(
            is_decimal_string(text, padded=True) & ~unsigned.rlike("^0[0-9]")
        ).alias("numbers"),
        F.bool_and(parse_integer(text).isNotNull() | text.isNull()).alias("integers"),
        F.max(whole_digits).alias("whole_digits"),
        F.max(F.greatest(F.length(unsigned) - whole_digits - 1, F.lit(0))).alias(
            "places"
        ),
        F.max(F.when(has_exponent, abs_exponent)).alias("exponent"),
        F.max(
            F.length(
                F.replace(F.substring_index(F.lower(unsigned), "e", 1), F.lit("."))
            )
        ).alias("digits"),
    )


def _infer_narrowest_type(
    booleans: bool,
    numbers: bool,
    integers: bool,
    whole_digits: int,
    places: int,
    exponent: float | None,
    digits: int,
) -> str:
    if not numbers:
        return "boolean" if booleans else "string"
    if integers:
        return "bigint"
    if exponent is None:
        return (
            f"decimal({whole_digits + places},{places})"
            if whole_digits + places <= _DECIMAL_DIGITS
            else "string"
        )
    return (
        "double"
        if digits <= _DOUBLE_DIGITS and exponent + digits <= _DOUBLE_EXPONENT
        else "string"
    )


def write_csv(
    df: DataFrame, path: str, keep_empty_text: bool = True, whole_seconds: bool = False
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV files with headers, and return the data read back from it.

    Nulls are written as empty fields. Empty strings are quoted, or written as nulls if ``keep_empty_text`` is false.
    Timestamps keep microsecond precision unless ``whole_seconds`` is set. File names follow partition order.
    """
    timestamp_format = (
        "yyyy-MM-dd HH:mm:ss" if whole_seconds else "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": f"{timestamp_format}XXX",
    }
    create_overwrite_writer(df, path).options(
        emptyValue='""' if keep_empty_text else "", **options
    ).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        multiLine=True, nullValue=_NULL_SENTINEL, **options
    )
    return reader.csv(escape_glob(path), mode="FAILFAST")
