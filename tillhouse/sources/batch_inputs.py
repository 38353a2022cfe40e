"""Batch input fingerprints, used to distinguish a rerun from new data that reuses a batch number."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.profiling import union_with_labels
from tillhouse.sources.folders import list_matching_paths, write_file


class BatchInputChangedError(ValueError):
    """Raised when a fully or partially written batch is rerun with different input."""


@dataclass(frozen=True)
class Fingerprint:
    """Per-table ``row_counts`` and an order-independent ``digest`` of the rows in a set of tables."""

    row_counts: Mapping[str, int]
    digest: str

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Fingerprint":
        """Compute the fingerprint of ``tables`` in a single scan, without shuffling the input rows."""

        def hash_rows(df: DataFrame) -> DataFrame:
            # xxhash64 skips nulls, so include a null indicator for each column.
            hash_args = ", ".join(
                f"{name}, isnull({name})" for name in map(quoted, df.columns)
            )
            return df.selectExpr(
                f"CAST(xxhash64({hash_args}) AS decimal(20,0)) AS hash"
            )

        hashed_df = union_with_labels(
            {name: hash_rows(df) for name, df in tables.items()}
        )
        checksums = sorted(
            map(
                tuple,
                hashed_df.groupBy("table_name")
                .agg(F.count("*"), F.sum("hash"))
                .collect(),
            )
        )
        row_counts = dict.fromkeys(tables, 0) | {
            name: count for name, count, _ in checksums
        }
        return cls(row_counts, hashlib.sha256(repr(checksums).encode()).hexdigest())


class BatchDigestStore:
    """Stores the digests of batches loaded into ``target`` as empty marker files named BATCH-ATTEMPT-DIGEST."""

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._path = f"{target}/batch_inputs"

    def claim(self, batch_no: int, fingerprint: Fingerprint, is_begun: bool) -> None:
        """Record a batch's input digest.

        Raises ``BatchInputChangedError`` if any of the batch has been written and the digest doesn't match.
        """
        _, attempt, digest = max(
            self._entries(f"{batch_no}-*"), default=(batch_no, 0, None)
        )
        if digest == fingerprint.digest:
            return
        if is_begun:
            raise BatchInputChangedError(
                f"Batch {batch_no} was loaded from other rows; load these as a new batch"
            )
        write_file(
            self._spark,
            f"{self._path}/{batch_no}-{attempt + 1}-{fingerprint.digest}",
            b"",
        )

    def is_loaded(self, fingerprint: Fingerprint, before: int) -> bool:
        """Return whether a batch numbered lower than ``before`` was loaded from identical input."""
        batch_nos = {
            batch_no
            for batch_no, _, _ in self._entries(f"*-{fingerprint.digest}")
            if batch_no < before
        }
        return any(
            max(self._entries(f"{batch_no}-*"))[2] == fingerprint.digest
            for batch_no in batch_nos
        )

    def _entries(self, pattern: str) -> list[tuple[int, int, str]]:
        name_parts = (
            path.rpartition("/")[2].split("-")
            for path in list_matching_paths(self._spark, self._path, pattern)
        )
        return [
            (int(batch_no), int(attempt), digest)
            for batch_no, attempt, digest in name_parts
        ]
