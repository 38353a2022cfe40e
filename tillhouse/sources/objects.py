"""List and ingest bucket objects, represented as a DataFrame of ``object_key``, ``modified_at`` and ``body``."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnNames, any_of, as_list
from tillhouse.functions.parsing import parse_date
from tillhouse.runtime import log, materialized
from tillhouse.sources.folder_walk import walk_folder, with_bodies
from tillhouse.sources.folders import is_file, qualified_uri
from tillhouse.sources.tables import BATCH_NO, AppendTable
from tillhouse.specs import TableSpec, required

# Landing prefix for point-of-sale files, laid out as FEED/yyyy-MM-dd/NAME.
SALES_PREFIX = "raw/sales/"

RAW_STORE = TableSpec(
    "raw_objects",
    required(relative_path="string", modified_at="timestamp_ntz", body="binary"),
)

ObjectSource = DataFrame | str


def read_objects(
    spark: SparkSession,
    source: ObjectSource,
    prefix: str = "",
    suffixes: ColumnNames = (),
) -> DataFrame:
    """Read the objects selected by ``filter_objects`` from a DataFrame or a folder, keying files by relative path.

    Empty and hidden files are included, and a missing folder yields no rows. Only the prefix is listed, and only
    files ending in one of the ``suffixes`` are read.
    """
    listing, load_bodies = _list_objects(spark, source, prefix)
    return load_bodies(filter_objects(listing, prefix, suffixes))


def _list_objects(
    spark: SparkSession, source: ObjectSource, prefix: str
) -> tuple[DataFrame, Callable]:
    """Return an object listing, which may lack ``body``, and a function that loads the bodies for a subset of it."""
    if isinstance(source, DataFrame):
        return source, lambda objects: objects
    if is_file(spark, source):
        folder, _, file_name = qualified_uri(spark, source).rpartition("/")
        return walk_folder(spark, folder, file_name).where(
            F.col("object_key") == file_name
        ), partial(with_bodies, folder=folder)
    return walk_folder(spark, source, prefix), partial(with_bodies, folder=source)


def filter_objects(
    objects: DataFrame, prefix: str = "", suffixes: ColumnNames = ()
) -> DataFrame:
    """Filter objects by key ``prefix`` and optional ``suffixes``, excluding folder markers."""
    key, suffixes = F.col("object_key"), as_list(suffixes)
    suffix_filter = (
        any_of(key.endswith(suffix) for suffix in suffixes)
        if suffixes
        else ~key.endswith("/")
    )
    return objects.where(key.startswith(prefix) & suffix_filter)


def build_prefix_manifest(objects: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return one row per prefix and matching object, with its relative path, size and modification time.

    Prefixes match as strings, not folders: ``raw/sales`` also matches ``raw/sales_old/``. All prefixes share one scan.
    """
    key = F.col("object_key")
    prefix_col = F.col("prefix")
    size = (
        F.col("size_bytes")
        if "size_bytes" in objects.columns
        else F.octet_length("body").cast("bigint")
    )
    listing = filter_objects(objects).where(
        any_of(key.startswith(prefix) for prefix in prefixes)
    )
    listing = listing.select(key, size.alias("size_bytes"), "modified_at")
    matches = listing.withColumn(
        "prefix", F.explode(F.lit(list(dict.fromkeys(prefixes))))
    ).where(key.startswith(prefix_col))
    return matches.select(
        prefix_col,
        F.substr(key, F.length(prefix_col) + 1).alias("relative_path"),
        "size_bytes",
        "modified_at",
    )


def read_raw_store(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest version of each object stored by ``ingest_prefix``, keyed by relative path."""
    store = AppendTable(spark, target, RAW_STORE)
    if store.next_batch() <= 2:
        return store.read()
    versions_df = store.read_numbered()
    join_keys = ["relative_path", BATCH_NO]
    is_superseded = F.col(BATCH_NO) < F.max(BATCH_NO).over(
        Window.partitionBy("relative_path")
    )
    superseded_df = materialized(
        versions_df.select(*join_keys, is_superseded.alias("replaced")).where(
            "replaced"
        ),
        "replaced-objects",
    )
    return versions_df.join(superseded_df, join_keys, "left_anti").drop(BATCH_NO)


def ingest_prefix(
    spark: SparkSession, source: ObjectSource, prefix: str, target: str
) -> int:
    """Copy the objects under ``prefix`` into the raw store at ``target`` and return the number copied.

    Objects already stored with the same modification time are skipped, and existing data is never rewritten. Reruns
    are therefore idempotent: they create no duplicates and write nothing if the source is unchanged.
    """
    store = AppendTable(spark, target, RAW_STORE)
    relative_path = F.substr("object_key", F.lit(len(prefix) + 1))
    listing, load_bodies = _list_objects(spark, source, prefix)
    pending_df = filter_objects(listing, prefix).withColumn(
        "relative_path", relative_path
    )
    if store.next_batch() > 1:
        # Compare listings first, so that only the bodies of new objects are read or shuffled.
        join_keys = ["relative_path", "modified_at"]
        missing_df = pending_df.select(join_keys).join(
            read_raw_store(spark, target), join_keys, "left_anti"
        )
        missing_df = materialized(missing_df, "missing-objects")
        if missing_df.isEmpty():
            return 0
        pending_df = pending_df.join(missing_df, join_keys, "left_semi")
    copied_count = store.read_batch(
        store.append(load_bodies(pending_df).withColumn("relative_path", relative_path))
    ).count()
    log.info("Copied %d objects under %r to %s", copied_count, prefix, target)
    return copied_count


def get_delivered_files(objects: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Return the CSV and JSON files keyed PREFIX/FEED/DAY/NAME, adding ``feed`` and ``business_date`` columns."""
    key_parts = F.split(F.substr(F.col("object_key"), F.lit(len(prefix) + 1)), "/")
    files = filter_objects(objects, prefix, (".csv", ".json")).where(
        F.size(key_parts) == 3
    )
    parsed_df = files.withColumns(
        {"feed": F.get(key_parts, 0), "business_date": parse_date(F.get(key_parts, 1))}
    )
    return parsed_df.where((F.col("feed") != "") & F.col("business_date").isNotNull())


def get_delivery_metadata(objects: DataFrame, prefix: str = SALES_PREFIX) -> DataFrame:
    """Return the ``feed``, ``business_date`` and ``arrived_at`` of each file from ``get_delivered_files``."""
    return get_delivered_files(objects, prefix).selectExpr(
        "feed", "business_date", "modified_at AS arrived_at"
    )
