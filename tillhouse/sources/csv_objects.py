"""Parse delivered CSV files, using each file's own header.

Spark's CSV reader applies one header to all files, silently repairs malformed quoting and can't number records.
Schemas drift between delivered files, so their bytes are parsed here with built-in expressions instead. Files must
be UTF-8 and follow RFC 4180, with LF or CRLF line endings and a header row of unique column names. Byte-order marks
and empty lines are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, first_matching_label
from tillhouse.functions.parsing import (
    INFERRED_TYPES,
    null_if_marker,
    parse_as,
    infer_type_index,
)
from tillhouse.operators.cleaning import normalize_column_name
from tillhouse.runtime import repartition_small_input

# Possessive quantifiers keep matching linear and avoid stack overflows on long files or fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_VALID_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'

WRONG_FIELD_COUNT = "Wrong number of fields"
MISSING_COLUMNS = "Missing required columns: "


def _parse_fields(record: Column) -> Column:
    """Split a well-formed record into an array of unquoted values."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def parse_csv_files(objects: DataFrame) -> DataFrame:
    """Return one row per object with its ``header``, non-empty ``lines`` and a ``problem`` if it is unreadable."""
    body_text = F.col("body").cast("string")
    # UTF-16 without a byte-order mark can pass UTF-8 validation, so detect it by its NUL bytes.
    is_utf8_text = F.is_valid_utf8(body_text) & ~body_text.contains("\0")
    text_without_bom = F.ltrim(body_text, F.lit("\N{BYTE ORDER MARK}"))
    decoded_df = repartition_small_input(objects, "object_key").select(
        "object_key", F.when(is_utf8_text, text_without_bom).alias("text")
    )

    text = F.col("text")
    lines = F.col("lines")
    header = F.col("header")
    lines_df = decoded_df.withColumn(
        "lines",
        F.when(
            text.rlike(_VALID_CSV_PATTERN),
            F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
        ),
    )
    problem = first_matching_label(
        {
            "Not UTF-8 text": text.isNull(),
            "Malformed quotes or line ends": lines.isNull(),
            "No header": header.isNull(),
            "Repeated heading": F.size(F.array_distinct(header)) < F.size(header),
        }
    )
    parsed_df = lines_df.withColumn("header", _parse_fields(F.get(lines, 0)))
    return parsed_df.select("object_key", header, lines, problem.alias("problem"))


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Explode ``parse_csv_files`` output into one row per record, with ``record_no``, ``raw_text`` and ``fields``.

    The header is record 0, which is emitted even for unreadable files. ``fields`` is null for the header and for
    records with the wrong field count, which are flagged in ``problem``.
    """
    readable_lines = F.when(F.col("problem").isNull(), F.col("lines")).otherwise(
        F.array(F.get("lines", 0))
    )
    records = files.select(
        "*", F.posexplode(readable_lines).alias("record_no", "raw_text")
    ).drop("lines")
    records = records.withColumn(
        "fields", F.when(F.col("record_no") > 0, _parse_fields(F.col("raw_text")))
    )
    field_count_matches = F.array_size("fields") == F.array_size("header")
    return records.withColumns(
        {
            "problem": F.coalesce(
                "problem", F.when(~field_count_matches, WRONG_FIELD_COUNT)
            ),
            "fields": F.when(field_count_matches, F.col("fields")),
        }
    )


def read_csv_objects(
    objects: DataFrame,
    column_mapping: Mapping[str, str],
    required: Sequence[str] = (),
    normalize_headers: bool = False,
    keep_raw_text: bool = False,
) -> DataFrame:
    """Read CSV objects into one DataFrame of string columns, flagging invalid records and files.

    ``column_mapping`` maps each output column to its header name. A column missing from a file is null, unless its
    header name is ``required``. With ``normalize_headers``, names match case-insensitively on letters and digits only.
    Rows have ``object_key``, a 1-based ``record_no`` and the mapped columns, plus ``problem`` and ``raw_text`` if
    invalid. A file-level error produces one such row with a null record number. ``keep_raw_text`` also retains the
    text of valid records, for callers that may reject them downstream.
    """
    files = parse_csv_files(objects)
    header = F.col("header")
    if normalize_headers:
        column_mapping = {
            name: normalize_column_name(header_name)
            for name, header_name in column_mapping.items()
        }
        required = [normalize_column_name(header_name) for header_name in required]
        normalized_header = F.transform(
            header,
            lambda header_name: F.regexp_replace(
                F.lower(header_name), r"[^\p{L}\p{N}]", ""
            ),
        )
        files = files.withColumn("header", normalized_header)

    missing_columns = F.array_except(
        F.lit(list(required)).cast("array<string>"), header
    )
    has_duplicate_headers = any_of(
        F.size(header) - F.size(F.array_remove(header, header_name)) > 1
        for header_name in column_mapping.values()
    )
    problem = F.coalesce(
        "problem",
        F.when(
            F.size(missing_columns) > 0,
            F.concat(F.lit(MISSING_COLUMNS), F.array_join(missing_columns, ", ")),
        ),
        F.when(has_duplicate_headers, "Several headings stand for one column"),
    )
    records = parse_csv_records(
        _with_header_positions(files, list(column_mapping.values())).withColumn(
            "problem", problem
        )
    )

    is_data_record = F.col("record_no") > 0
    is_invalid = F.col("problem").isNotNull()
    return records.where(is_data_record | is_invalid).select(
        "object_key",
        F.when(is_data_record, F.col("record_no")).cast("bigint").alias("record_no"),
        *(
            _get_field_value(index).alias(name)
            for index, name in enumerate(column_mapping)
        ),
        "problem",
        F.when(is_invalid | keep_raw_text, F.col("raw_text")).alias("raw_text"),
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have no ``problem``."""
    return records.where(F.col("problem").isNull()).drop("problem", "raw_text")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected files and records, with ``problem`` renamed to ``reason``."""
    reason = F.col("problem").alias("reason")
    return records.where(F.col("problem").isNotNull()).select(
        "object_key", "record_no", reason, "raw_text"
    )


def _with_header_positions(files: DataFrame, header_names: Sequence[str]) -> DataFrame:
    """Resolve column positions once per file, for use by ``_get_field_value``."""
    positions = (
        (F.array_position("header", header_name) - 1).cast("int")
        for header_name in header_names
    )
    return files.withColumn("places", F.array(*positions))


def _get_field_value(index: int) -> Column:
    return F.get("fields", F.col("places")[index])


def infer_file_schemas(objects: DataFrame) -> DataFrame:
    """Return the valid record count, missing value count and inferred type for each column of each readable file."""
    records = parse_csv_records(parse_csv_files(objects))
    cells = F.when(
        F.col("problem").isNull(),
        F.arrays_zip("header", F.coalesce("fields", F.array()).alias("fields")),
    )
    cells = records.select(
        "object_key", "record_no", F.posexplode(cells).alias("place", "cell")
    )
    value = null_if_marker(F.col("cell.fields"))
    is_data_record = F.col("record_no") > 0
    per_column = cells.groupBy(
        "object_key",
        (F.col("place") + 1).alias("column_no"),
        F.col("cell.header").alias("heading"),
    )
    return per_column.agg(
        F.count_if(is_data_record).alias("row_count"),
        F.count_if(is_data_record & value.isNull()).alias("missing_count"),
        F.lit(list(INFERRED_TYPES))[F.max(infer_type_index(value))].alias(
            "inferred_type"
        ),
    )


def detect_file_schema_drift(
    objects: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Compare each file with ``expected_types``, keyed by header name, and return one row per schema issue.

    The ``issue`` is a 'missing' or 'extra' column, a 'wrong_type' column with its ``bad_values`` count, or an
    'unreadable' file. Missing values and invalid records don't count as type errors.
    """
    expected_columns = F.lit(list(expected_types))
    records = parse_csv_records(
        _with_header_positions(parse_csv_files(objects), list(expected_types))
    )
    values = [
        null_if_marker(_get_field_value(index)) for index in range(len(expected_types))
    ]
    bad_value_counts = [
        F.count_if(
            value.isNotNull() & parse_as(value, data_type, padded=False).isNull()
        )
        for value, data_type in zip(values, expected_types.values())
    ]
    is_readable = F.col("problem").isNull() | (F.col("record_no") > 0)
    file_stats_df = records.groupBy(
        "object_key", "header", is_readable.alias("is_readable")
    ).agg(
        F.map_from_arrays(expected_columns, F.array(*bad_value_counts)).alias(
            "bad_values"
        )
    )

    def build_issues(issue: str, column_names: Column) -> Column:
        return F.transform(
            column_names,
            lambda name: F.struct(
                F.lit(issue).alias("issue"), name.alias("column_name")
            ),
        )

    drift = F.concat(
        build_issues("missing", F.array_except(expected_columns, "header")),
        build_issues("extra", F.array_except("header", expected_columns)),
        build_issues(
            "wrong_type",
            F.filter(expected_columns, lambda name: F.col("bad_values")[name] > 0),
        ),
    )
    issues = F.when(F.col("is_readable"), drift).otherwise(
        build_issues("unreadable", F.lit(["*"]))
    )
    bad_value_count = F.when(
        F.col("issue") == "wrong_type", F.col("bad_values")[F.col("column_name")]
    )
    issues_df = file_stats_df.select("*", F.inline(issues))
    return issues_df.select(
        "object_key", "issue", "column_name", bad_value_count.alias("bad_values")
    )
