"""Tests for listing objects and ingesting them into the raw store."""

import os
from datetime import UTC
from pathlib import Path

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, make_lake_objects_df
from tillhouse.sources.folder_walk import walk_folder
from tillhouse.sources.objects import (
    ingest_prefix,
    build_prefix_manifest,
    read_objects,
    read_raw_store,
)


def test_ingests_only_new_and_modified_objects(spark, target):
    initial_df = make_lake_objects_df(
        spark, {"in/": b"", "in/_empty": b"", "in/a": b"\xff", "out/a": b"x"}
    )
    assert ingest_prefix(spark, initial_df, "in/", target) == 2
    assert ingest_prefix(spark, initial_df, "in/", target) == 0
    assert ingest_prefix(spark, initial_df, "nothing/", target) == 0

    updates_df = make_lake_objects_df(spark, {"in/a": b"new", "in/b": b"new"})
    updates_df = updates_df.withColumn(
        "modified_at", F.expr("modified_at + INTERVAL 1 DAY")
    )
    assert ingest_prefix(spark, updates_df, "in/", target) == 2
    stored_df = read_raw_store(spark, target).select("relative_path", "body")
    assert_rows_equal(stored_df, [("_empty", b""), ("a", b"new"), ("b", b"new")])


def test_reruns_do_not_duplicate_data_on_disk(spark, target):
    for _ in range(11):
        ingest_prefix(
            spark,
            make_lake_objects_df(spark, {"in/a": b"1", "in/b": b"1"}),
            "in/",
            target,
        )
    assert spark.read.parquet(*map(str, Path(target).rglob("*.parquet"))).count() == 2
    assert len(list(Path(target).glob("*/batch_no=*"))) == 1


def test_reads_and_ingests_objects_from_directory(spark, tmp_path, target):
    bucket = tmp_path / "my bucket"
    bodies = {
        "raw/a+b (café) 100%.txt": b"abc",
        "raw/day=1/x.csv": b"\0",
        "other.csv": b"12",
    }
    for key, body in bodies.items():
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(body)

    manifest_df = build_prefix_manifest(read_objects(spark, str(bucket)), [""]).select(
        "relative_path", "size_bytes"
    )
    assert_rows_equal(manifest_df, [(key, len(body)) for key, body in bodies.items()])
    assert ingest_prefix(spark, str(bucket), "raw/", target) == 2
    assert_rows_equal(
        read_objects(spark, str(bucket / "other.csv")).select("object_key", "body"),
        [("other.csv", b"12")],
    )
    assert read_objects(spark, str(tmp_path / "absent")).isEmpty()


def test_ingests_empty_and_hidden_files_under_prefix(spark, tmp_path, target):
    bucket = tmp_path / "my bucket 100%"
    expected_files = {
        "_DONE": b"",
        ".hidden/a é%20.csv": b"1",
        "deep/er/still.gz": b"\xff not compressed",
    }
    for key, body in {
        **{f"raw/{key}": body for key, body in expected_files.items()},
        "other.csv": b"2",
    }.items():
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(body)
        os.utime(bucket / key, (0, NOW.replace(tzinfo=UTC).timestamp()))
    (bucket / "raw" / "nothing here").mkdir()
    # Add a symlink cycle outside the prefix; listing it would recurse forever.
    (bucket / "elsewhere").symlink_to(bucket)

    assert ingest_prefix(spark, str(bucket), "raw/", target) == 3
    assert_rows_equal(
        read_raw_store(spark, target),
        [(key, NOW, body) for key, body in expected_files.items()],
    )
    assert walk_folder(spark, str(bucket), "raw/dee").count() == 1
    assert walk_folder(spark, str(tmp_path / "absent")).isEmpty()
