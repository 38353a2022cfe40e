"""Ingest sales files from a landing directory and record each file's status in a ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import (
    any_of,
    first_matching_label,
    timestamp_ntz_literal,
)
from tillhouse.operators.joins import join_dimension, prefilter_by_keys
from tillhouse.runtime import checkpointed, run_in_parallel
from tillhouse.sources.csv_objects import parse_csv_files, parse_csv_records
from tillhouse.sources.folder_walk import with_bodies
from tillhouse.sources.json_lines import read_json_objects
from tillhouse.sources.objects import filter_objects
from tillhouse.sources.tables import AppendTable
from tillhouse.specs import TableSpec, fields
from tillhouse.streaming.batches import read_file_listing_stream, for_each_batch

_SUFFIXES = (".csv", ".json")
_LINEAGE_FIELDS = fields(
    relative_path="string", record_no="bigint", load_date="timestamp_ntz"
)

# The delivery column is the deduplication key: a hash of the file's directory, extension and contents.
FILE_LEDGER = TableSpec(
    "file_ledger",
    (
        *fields(
            relative_path="string",
            modified_at="timestamp_ntz",
            size_bytes="bigint",
            delivery="string",
        ),
        *fields(
            status="string",
            staged_records="bigint",
            bad_records="bigint",
            load_date="timestamp_ntz",
        ),
    ),
    primary_key=("relative_path",),
)
STAGED_RECORDS = TableSpec(
    "staged_records",
    (*_LINEAGE_FIELDS, *fields(values="map<string,string>", raw_text="string")),
)
QUARANTINED_RECORDS = TableSpec(
    "quarantined_records",
    (*_LINEAGE_FIELDS, *fields(reason="string", raw_text="string")),
)


class LandingZone:
    """Manages the ledger, staging and quarantine tables at ``target`` for a landing directory.

    A file's ``status`` is the first that applies: 'ignored' if its extension is not .csv or .json; 'empty'; 'resent'
    if it duplicates an earlier file's directory, extension and contents; 'unreadable' if it is invalid UTF-8 or
    malformed CSV; otherwise 'loaded'. Records from loaded files are staged as strings, with ``values`` keyed by
    header or field name. CSV records with the wrong field count and JSON lines that are not a single object are
    quarantined instead.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._target = target
        self.ledger = AppendTable(spark, target, FILE_LEDGER)
        self.staging = AppendTable(spark, target, STAGED_RECORDS)
        self.quarantine = AppendTable(spark, target, QUARANTINED_RECORDS)

    def ingest(self, landing_dir: str, prefix: str, run_time: datetime) -> None:
        """Resume the stream and block until all available files under ``prefix`` are recorded in the ledger."""

        def process_batch(listing_df: DataFrame, batch_no: int) -> None:
            if self.ledger.has_batch(batch_no):
                return
            files_df = with_bodies(
                filter_objects(listing_df, suffixes=_SUFFIXES).where("size_bytes > 0"),
                landing_dir,
            )
            files_df = checkpointed(files_df.withColumn("delivery", _delivery_hash()))
            duplicate_flags_df = checkpointed(self._resends(files_df))
            records_df = checkpointed(
                _parse_records(
                    files_df.join(
                        duplicate_flags_df.where("is_resent"), "object_key", "left_anti"
                    )
                )
            )
            lineage = {
                "relative_path": F.substr("object_key", F.lit(len(prefix) + 1)),
                "load_date": timestamp_ntz_literal(run_time),
            }
            run_in_parallel(
                listing_df.sparkSession,
                lambda: self.staging.append(
                    records_df.where("reason IS NULL").withColumns(lineage), batch_no
                ),
                lambda: self.quarantine.append(
                    records_df.where("reason IS NOT NULL").withColumns(lineage),
                    batch_no,
                ),
            )
            self.ledger.append(
                _entries(listing_df, duplicate_flags_df, records_df).withColumns(
                    lineage
                ),
                batch_no,
            )

        stream_df = read_file_listing_stream(
            self._spark, landing_dir, prefix, self._target
        )
        for_each_batch(stream_df, self._target, process_batch).awaitTermination()

    def _resends(self, files_df: DataFrame) -> DataFrame:
        """Flag as ``is_resent`` files whose hash is in the ledger or earlier in the batch (by mtime, then key)."""
        incoming_df = files_df.select("delivery", "modified_at", "object_key")
        existing_df = prefilter_by_keys(
            self.ledger.read().select("delivery"), incoming_df, "delivery"
        )
        # Ledger rows get a null modified_at and object_key in the union, so they sort first.
        combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        earliest_df = combined_df.groupBy("delivery").agg(
            F.min(F.struct("modified_at", "object_key")).alias("first")
        )
        joined_df = join_dimension(incoming_df, earliest_df, "delivery")
        return joined_df.selectExpr(
            "object_key",
            "delivery",
            "first.object_key IS DISTINCT FROM object_key AS is_resent",
        )


def ingest_landing_folder(
    spark: SparkSession, landing_dir: str, prefix: str, target: str, run_time: datetime
) -> DataFrame:
    """Ingest the files added under ``prefix`` since the last run and return the full ledger."""
    zone = LandingZone(spark, target)
    zone.ingest(landing_dir, prefix, run_time)
    return zone.ledger.read()


def _delivery_hash() -> Column:
    directory = F.regexp_replace("object_key", r"[^/]*\z", "")
    extension = F.substring_index("object_key", ".", -1)
    return F.sha2(F.concat_ws(" ", F.sha2("body", 256), extension, directory), 256)


def _parse_records(files_df: DataFrame) -> DataFrame:
    """Parse records, setting ``reason`` on malformed ones. Each unreadable file gives a row with null ``record_no``."""
    csv_df = parse_csv_records(
        parse_csv_files(filter_objects(files_df, suffixes=".csv"))
    )
    csv_df = csv_df.where("record_no > 0 OR problem IS NOT NULL").selectExpr(
        *("object_key", "nullif(record_no, 0) AS record_no", "raw_text"),
        *("map_from_arrays(header, fields) AS values", "problem AS reason"),
    )

    text = F.col("body").cast("string")
    json_files_df = filter_objects(files_df, suffixes=".json")
    normalized = F.replace(
        F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")), F.lit("\r\n"), F.lit("\n")
    ).cast("binary")
    json_df = read_json_objects(
        json_files_df.where(F.is_valid_utf8(text)).withColumn("body", normalized),
        {},
        keep_raw_text=True,
    )
    json_df = json_df.selectExpr(
        *("object_key", "line_no AS record_no", "raw_text"),
        "if(is_corrupt, NULL, from_json(raw_text, 'map<string,string>')) AS values",
        "if(is_corrupt, 'Not one JSON object', NULL) AS reason",
    )
    non_utf8_df = json_files_df.where(~F.is_valid_utf8(text)).select(
        "object_key", F.lit("Not UTF-8 text").alias("reason")
    )
    return csv_df.unionByName(json_df).unionByName(
        non_utf8_df, allowMissingColumns=True
    )


def _entries(
    listing_df: DataFrame, duplicate_flags_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    counts_df = records_df.groupBy("object_key").agg(
        F.expr("count_if(reason IS NULL) AS staged_records"),
        F.expr("count_if(reason IS NOT NULL AND record_no IS NOT NULL) AS bad_records"),
        F.expr("bool_or(record_no IS NULL) AS is_unreadable"),
    )
    status_rules = {
        "ignored": ~any_of(map(F.col("object_key").endswith, _SUFFIXES)),
        "empty": F.col("size_bytes") == 0,
        "resent": F.col("is_resent"),
        "unreadable": F.col("is_unreadable"),
        "loaded": F.lit(True),
    }
    ledger_df = listing_df.join(duplicate_flags_df, "object_key", "left").join(
        counts_df, "object_key", "left"
    )
    return ledger_df.withColumn("status", first_matching_label(status_rules)).fillna(
        0, ["staged_records", "bad_records"]
    )
