"""Tests for the shared folder, parallel execution and the CLI."""

import time
from types import SimpleNamespace

import pytest

from tillhouse import cli
from tillhouse.runtime import (
    run_in_parallel,
    materialized,
    new_workspace,
    repartition_small_input,
    get_shared_folder,
)


def test_intermediate_data_is_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace(spark, "job").startswith(checkpoint_dir) and new_workspace(
        spark, "job"
    ) != new_workspace(spark, "job")
    assert all(
        checkpoint_dir in path
        for path in materialized(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_repartitions_only_inputs_above_min_size_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism

    def create_parquet_input(num_rows: int, num_files: int):
        path = f"{tmp_path}/{num_rows}-{num_files}"
        spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha2(string(id), 256) AS key"
        ).write.parquet(path)
        return spark.read.parquet(path)

    assert (
        repartition_small_input(
            create_parquet_input(20_000, 1), "key"
        ).rdd.getNumPartitions()
        == cores
    )
    for df in (
        create_parquet_input(20_000, cores),
        create_parquet_input(10, 1),
        spark.range(10**12).toDF("key"),
    ):
        assert repartition_small_input(df, "key") is df


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished == [None]


def test_cli_lists_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.all_queries()
    )


def test_cli_runs_query(spark, typical_tables, tmp_path, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "run",
            "date_dimension",
            "--data",
            typical_tables,
            "--target",
            target,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(f"{target}/dim_date").count()
        > 0
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "daily_sales", "--data", typical_tables, "--target", target])
