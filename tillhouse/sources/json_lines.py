"""Read JSON Lines files, which contain one object per line."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.functions.parsing import parse_as
from tillhouse.runtime import repartition_small_input

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Round-trips every byte as one character, so that lines can be split before their encoding is validated.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read trusted JSON Lines files of any size with Spark's JSON source. A malformed line fails the job."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_json_objects(
    objects: DataFrame,
    column_mapping: Mapping[str, tuple[str, str]],
    keep_raw_text: bool = False,
) -> DataFrame:
    """Parse delivered JSON files against a declared schema, returning one row per non-empty line.

    ``column_mapping`` maps each output column to its JSON field and type. Numbers may be quoted or unquoted, while
    string columns require a JSON string; any other value becomes null without affecting other fields. Rows have
    ``object_key``, ``line_no`` (1-based, counting empty lines) and the mapped columns. Lines that aren't exactly one
    JSON object are flagged ``is_corrupt`` and retain their ``raw_text``. ``keep_raw_text`` retains it for all lines.
    """
    exploded_lines = F.posexplode(
        F.split(F.decode("body", _BYTE_PRESERVING_ENCODING), "\n")
    ).alias("place", "piece")
    lines_df = (
        repartition_small_input(objects, "object_key")
        .select("object_key", exploded_lines)
        .where(F.col("piece") != "")
    )
    lines_df = lines_df.withColumn(
        "line", F.encode("piece", _BYTE_PRESERVING_ENCODING).cast("string")
    )

    line = F.col("line")
    # A string field accepts quoted and unquoted numbers; a variant field distinguishes strings from other types.
    field_ddls = [
        f"{quoted(field)} {'variant' if data_type == 'string' else 'string'}"
        for field, data_type in column_mapping.values()
    ]
    schema = f"array<struct<{', '.join([*field_ddls, f'{_SENTINEL_FIELD} bigint'])}>>"
    # from_json ignores anything after the first value, so wrap the line in an array that ends with a sentinel
    # holding the line's hash. The sentinel is the second element only if the line was exactly one value.
    line_hash = F.xxhash64(line)
    normalized_line = _quote_numbers(
        line,
        [
            field
            for field, data_type in column_mapping.values()
            if data_type.startswith("decimal")
        ],
    )
    wrapped_json = F.concat(
        F.lit("["),
        normalized_line,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        line_hash.cast("string"),
        F.lit("}]"),
    )
    is_candidate = F.is_valid_utf8(line) & F.ltrim(line, F.lit(" \t\r")).startswith("{")
    parsed_df = lines_df.withColumn(
        "values",
        F.when(is_candidate, F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
    )

    is_valid = (F.get("values", 1)[_SENTINEL_FIELD] == line_hash).eqNullSafe(True)
    records = parsed_df.withColumn("record", F.when(is_valid, F.get("values", 0)))
    return records.select(
        "object_key",
        (F.col("place") + 1).cast("bigint").alias("line_no"),
        F.col("record").isNull().alias("is_corrupt"),
        *(
            _parse_value(F.col("record")[field], data_type).alias(name)
            for name, (field, data_type) in column_mapping.items()
        ),
        F.when(F.col("record").isNull() | keep_raw_text, F.make_valid_utf8(line)).alias(
            "raw_text"
        ),
    )


def _quote_numbers(line: Column, field_names: Sequence[str]) -> Column:
    """Quote the numbers in these fields so that ``from_json`` doesn't lose precision by parsing them as doubles."""
    for name in field_names:
        line = F.regexp_replace(
            line,
            rf'("{re.escape(name)}"\s*:\s*)({_JSON_NUMBER_PATTERN})(?=\s*[,}}])',
            '$1"$2"',
        )
    return line


def _parse_value(value: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return parse_as(value, data_type, padded=False)
