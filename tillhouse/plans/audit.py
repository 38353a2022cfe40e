"""Pipeline audit log: input, output and rejected row counts for each layer of each run."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal, timestamp_ntz_literal
from tillhouse.operators.numbering import get_max_key
from tillhouse.sources.tables import AppendTable
from tillhouse.specs import Field, TableSpec, required

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PARTIAL = "PARTIAL"
REPLAY_MESSAGE = "Replay of a finished batch: nothing was written, and the counts are those of the stored batch"

PIPELINE_AUDIT = TableSpec(
    "pipeline_audit",
    (
        *required(
            audit_id="bigint",
            pipeline_name="string",
            load_no="bigint",
            layer_name="string",
        ),
        *required(input_count="bigint", output_count="bigint", rejected_count="bigint"),
        *required(status="string", execution_time="timestamp_ntz"),
        Field("comments", "string"),
    ),
    primary_key=("audit_id",),
    checks={
        "input_count": "least(output_count, rejected_count) >= 0 AND output_count + rejected_count <= input_count",
        "status": f"status IN ('{SUCCESS}', '{FAILED}', '{PARTIAL}')",
    },
)


@dataclass(frozen=True)
class LayerResult:
    """The outcome of one layer. Rejected rows are expected and don't fail the layer."""

    layer_name: str
    input_count: int = 0
    output_count: int = 0
    rejected_count: int = 0
    status: str = SUCCESS
    comments: str | None = None


class RunProgress:
    """Tracks the progress of each layer in a run. A layer has a known number of steps, which may run concurrently."""

    def __init__(self, steps_per_layer: Mapping[str, int], is_replay: bool = False):
        self._comments = REPLAY_MESSAGE if is_replay else None
        self._expected = steps_per_layer
        self._outcomes: dict[str, list[Exception | None]] = {
            layer: [] for layer in steps_per_layer
        }

    @contextmanager
    def step(self, layer: str) -> Iterator[None]:
        """Record the outcome of one step of a layer, re-raising any exception."""
        try:
            yield
        except Exception as error:
            self._outcomes[layer].append(error)
            raise
        self._outcomes[layer].append(None)

    def results(self, counts: Mapping[str, Sequence[int]]) -> list[LayerResult]:
        """Return a result for each layer that ran at least one step, given its input, output and rejected counts.

        A layer is FAILED if any of its steps raised, and PARTIAL if a failure elsewhere prevented some from running.
        """
        results = []
        for layer, outcomes in self._outcomes.items():
            errors = "; ".join(repr(error) for error in outcomes if error is not None)
            status = (
                FAILED
                if errors
                else SUCCESS if len(outcomes) == self._expected[layer] else PARTIAL
            )
            if outcomes:
                results.append(
                    LayerResult(
                        layer,
                        *counts[layer],
                        status=status,
                        comments=errors or self._comments,
                    )
                )
        return results


def append_audit_log(
    table: AppendTable,
    pipeline_name: str,
    load_no: int,
    results: Sequence[LayerResult],
    run_time: datetime,
) -> None:
    """Append one run's results to the audit table, continuing from the maximum existing ``audit_id``."""
    entries = [
        {
            "audit_id": audit_id,
            "pipeline_name": pipeline_name,
            "load_no": load_no,
            **asdict(result),
        }
        for audit_id, result in enumerate(
            results, start=get_max_key(table.newest_first(), "audit_id") + 1
        )
    ]
    fields_ddl = ", ".join(
        f"{field.name}: {field.data_type}" for field in PIPELINE_AUDIT.fields
    )
    audit_df = table.spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(entries, f"array<struct<{fields_ddl}>>"))
    )
    table.append(audit_df.withColumn("execution_time", timestamp_ntz_literal(run_time)))
