"""Tests for batch-loaded append and upsert tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import table
from tillhouse.sources.folders import overwrite_parquet
from tillhouse.sources.tables import AppendTable, UpsertTable
from tillhouse.specs import TableSpec, fields

PAIRS_SPEC = TableSpec("pairs", fields(key="int", value="string"), primary_key=("key",))
RANGE_PARTITIONED_SPEC = PAIRS_SPEC.extended("pairs", ranged_by="key")


def test_missing_table_reads_as_empty_with_schema(spark, target):
    for target_table in (
        AppendTable(spark, target, PAIRS_SPEC),
        UpsertTable(spark, target, PAIRS_SPEC),
    ):
        assert (
            target_table.read().dtypes == [("key", "int"), ("value", "string")]
            and target_table.read().isEmpty()
        )


def test_append_skips_committed_batch(spark, tmp_path):
    target_table = AppendTable(
        spark, str(tmp_path / "with space, é and 100%"), PAIRS_SPEC
    )
    target_table.append(table(spark, PAIRS_SPEC, [(1, "a")]), 1)
    target_table.append(table(spark, PAIRS_SPEC, [(1, "again")]), 1)
    assert target_table.append(table(spark, PAIRS_SPEC, [(2, "b")])) == 2
    assert_rows_equal(target_table.read_numbered(), [(1, "a", 1), (2, "b", 2)])
    assert_rows_equal(target_table.read(through=1), [(1, "a")])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, target):
    target_table = AppendTable(spark, target, PAIRS_SPEC)
    partial_df = table(spark, PAIRS_SPEC, [(1, "half")])
    writer_without_marker = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(target_table.batch_path(1))
    assert target_table.read().isEmpty()
    target_table.append(table(spark, PAIRS_SPEC, [(1, "whole")]))
    assert_rows_equal(target_table.read(), [(1, "whole")])


def test_failed_merge_leaves_table_unchanged(spark, target):
    target_table = UpsertTable(spark, target, PAIRS_SPEC)
    target_table.merge(table(spark, PAIRS_SPEC, [(1, "a")]))
    with pytest.raises(Exception, match="disk full"):
        target_table.merge(
            spark.range(50).selectExpr(
                "id AS key", "if(id = 49, raise_error('disk full'), 'b') AS value"
            )
        )
    assert_rows_equal(target_table.read(), [(1, "a")])
    target_table.merge(table(spark, PAIRS_SPEC, [(1, "b")]))
    assert_rows_equal(target_table.read(), [(1, "b")])


def test_upserts_and_deletes_match_dict_reference_model(spark, target):
    rng = random.Random(6)
    target_table = UpsertTable(spark, target, RANGE_PARTITIONED_SPEC)
    snapshots = [{}]
    keys = [None, 0, 1, 2, -1, 70_000, 70_001, 2**31 - 1]
    for batch_no in range(1, 9):
        changes = {
            key: rng.choice(["gone", None, f"v{batch_no}"])
            for key in rng.sample(keys, 4)
        }
        target_table.merge(
            table(spark, PAIRS_SPEC, list(changes.items())),
            delete_when=F.col("value") == "gone",
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value != "gone"
            }
        )
    for batch_no, snapshot in enumerate(snapshots):
        assert_rows_equal(target_table.read(through=batch_no), snapshot.items())

    assert "Join" not in get_physical_plan(target_table.read())
    superseded = [
        path.removeprefix("file:") for path in target_table.superseded_paths()
    ]
    assert superseded and not any(
        path in file for path in superseded for file in target_table.read().inputFiles()
    )


def test_small_merges_read_and_rewrite_only_affected_partitions(
    spark, target, as_if_large
):
    target_table = UpsertTable(spark, target, RANGE_PARTITIONED_SPEC)
    target_table.merge(
        spark.range(0, 5 * 2**16, 2**12).selectExpr("id AS key", "'first' AS value")
    )
    untouched = {
        file
        for file in target_table.read().inputFiles()
        if "key_range=65536/" not in file
    }
    for offset in range(12):
        batch_df = table(spark, PAIRS_SPEC, [(2**16 + offset, "later")])
        assert all(
            "key_range=65536/" in file
            for file in target_table.read_around(batch_df).inputFiles()
        )
        target_table.merge(batch_df)
    target_table.merge(batch_df.limit(0))
    assert (
        len(untouched) == 4
        and untouched < set(target_table.read().inputFiles())
        and target_table.read().count() == 91
    )
    assert len(list(Path(target).rglob("*.parquet"))) == 5 + 12


def test_append_table_prunes_partitions_by_batch_key_range(spark, target, as_if_large):
    target_table = AppendTable(spark, target, RANGE_PARTITIONED_SPEC)
    target_table.append(table(spark, PAIRS_SPEC, [(1, "near"), (2**20, "far")]))
    pruned_df = target_table.read_around(table(spark, PAIRS_SPEC, [(2, None)]))
    assert_rows_equal(pruned_df, [(1, "near")])
    assert any(
        "PartitionFilters" in line and "key_range" in line
        for line in get_physical_plan(pruned_df).splitlines()
    )


def test_overwrite_replaces_previous_output_but_protects_unrelated_files(spark, target):
    overwrite_parquet(table(spark, PAIRS_SPEC, [(1, "a")]), target)
    assert_rows_equal(
        overwrite_parquet(table(spark, PAIRS_SPEC, [(2, "b")]), target), [(2, "b")]
    )
    unrelated_file = Path(target, "notes.txt")
    unrelated_file.write_text("mine")
    for path in (target, str(unrelated_file)):
        with pytest.raises(FileExistsError):
            overwrite_parquet(table(spark, PAIRS_SPEC, []), path)
    assert unrelated_file.read_text() == "mine"
