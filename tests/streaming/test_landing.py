"""Tests that ingestion jobs track every file in a landing directory. The files are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, values
from tillhouse.streaming.landing import LandingZone, ingest_landing_folder


def write_landing_files(folder: Path, bodies: dict[str, bytes]) -> str:
    for index, (key, body) in enumerate(bodies.items()):
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(body)
        os.utime(folder / key, (0, 1000 + index))
    return str(folder)


def test_ledger_records_each_file_exactly_once_across_restarts(
    spark, tmp_path, target, stop_at
):
    def ingest(bodies: dict[str, bytes]):
        return ingest_landing_folder(
            spark, write_landing_files(tmp_path / "landing", bodies), "in/", target, NOW
        )

    sales_csv = b"OrderId,Amount\r\n1,2.50\r\n\r\n2\r\n"
    ingest(
        {
            "in/n/_z.csv": sales_csv,
            "in/n/a.csv": sales_csv,
            "in/_DONE": b"",
            "in/.empty.json": b"",
            "out/b.csv": sales_csv,
        }
    )
    json_lines = b'\xef\xbb\xbf{"OrderId": 3}\r\n\r\n{"Ord'
    stop_at("file_ledger")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest(
            {
                "in/n/again.csv": sales_csv,
                "in/s/a.json": json_lines,
                "in/x.json": b"\xff",
            }
        )
    ledger_df = ingest({"in/s/a.csv": sales_csv, "in/open.csv": b'A\n"1'})
    assert_rows_equal(
        ledger_df.select("relative_path", "status", "staged_records", "bad_records"),
        [
            *((path, "loaded", 1, 1) for path in ("n/_z.csv", "s/a.csv", "s/a.json")),
            *((path, "resent", 0, 0) for path in ("n/a.csv", "n/again.csv")),
            *((path, "unreadable", 0, 0) for path in ("x.json", "open.csv")),
            ("_DONE", "ignored", 0, 0),
            (".empty.json", "empty", 0, 0),
        ],
    )
    zone = LandingZone(spark, target)
    sale = {"OrderId": "1", "Amount": "2.50"}
    staged_by_path = {
        row.relative_path: (row.values, row.load_date)
        for row in zone.staging.read().collect()
    }
    assert staged_by_path == {
        "n/_z.csv": (sale, NOW),
        "s/a.csv": (sale, NOW),
        "s/a.json": ({"OrderId": "3"}, NOW),
    }
    assert (
        zone.staging.read().count() == 3
        and zone.quarantine.read().dropna(subset="reason").count() == 5
    )

    files_before_rerun = set(Path(target).rglob("*.parquet"))
    ingest({})
    assert set(Path(target).rglob("*.parquet")) == files_before_rerun
