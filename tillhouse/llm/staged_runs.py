"""Run stages sequentially with checkpoints, so that an interrupted job resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.tasks import releasing_shuffles
from tillhouse.runtime import logged
from tillhouse.sources.batch_inputs import BatchDigestStore, Fingerprint
from tillhouse.sources.folders import escape_glob, list_matching_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StagedRun:
    """A resumable run of named ``stages``, whose outputs are checkpointed as Parquet tables in ``folder``.

    Each stage attempt writes a separate table, which is used only once Spark has written its ``_SUCCESS`` marker, so
    nothing is ever overwritten. A folder supports one writer at a time and a single version of the stages.
    """

    spark: SparkSession
    folder: str
    stages: Sequence[tuple[str, Stage]]

    def claim(self, inputs: Mapping[str, DataFrame]) -> None:
        """Record a fingerprint of the run's inputs in a single scan.

        Raises ``BatchInputChangedError`` if a stage has already completed with different input rows.
        """
        has_completed_stage = any(
            self.result(name) is not None for name, _ in self.stages
        )
        BatchDigestStore(self.spark, self.folder).claim(
            1, Fingerprint.of(inputs), has_completed_stage
        )

    def finish(self, docs: DataFrame, data_dir: str) -> DataFrame:
        """Run each incomplete stage on the previous stage's checkpoint, and return the last stage's output."""
        for name, stage in self.stages:
            if self.result(name) is None:
                with logged(f"Stage {name}"):
                    self._store(name, stage(self.spark, docs, data_dir))
            docs = self.result(name)
        return docs

    def result(self, name: str) -> DataFrame | None:
        """Return a stage's checkpointed output, or None if the stage hasn't completed."""
        success_markers = list_matching_paths(
            self.spark, f"{self.folder}/{name}", "attempt-*/_SUCCESS"
        )
        return (
            self.spark.read.parquet(
                escape_glob(min(success_markers).removesuffix("/_SUCCESS"))
            )
            if success_markers
            else None
        )

    def _store(self, name: str, df: DataFrame) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with releasing_shuffles(self.spark):
            writer.parquet(f"{self.folder}/{name}/attempt-{uuid.uuid4().hex}")
