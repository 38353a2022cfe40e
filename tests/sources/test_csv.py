"""Tests for CSV tables and raw CSV objects. The malformed files are synthetic."""

import csv
import io
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.awkward import TEXTS
from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, make_lake_objects_df, table, values
from tillhouse.sources.csv_objects import read_csv_objects, get_valid_records
from tillhouse.sources.csv_tables import read_csv, write_csv

CELLS = st.text('ab ,"\r\n\\#é\t\U0001f600', max_size=6)
RECORDS = st.lists(st.tuples(CELLS, CELLS), min_size=40, max_size=40)
batches = settings(max_examples=4, deadline=None, database=None, derandomize=True)


@batches
@given(RECORDS)
def test_read_csv_objects_parses_python_csv_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("B", "A"), *records])
    valid_df = get_valid_records(
        read_csv_objects(
            make_lake_objects_df(spark, {"f": buffer.getvalue().encode()}),
            {"a": "A", "b": "B", "c": "C"},
        )
    )
    assert_rows_equal(
        valid_df,
        [
            ("f", record_no, a, b, None)
            for record_no, (b, a) in enumerate(records, start=1)
        ],
    )


@batches
@given(RECORDS)
def test_csv_export_round_trips(spark, tmp_path_factory, records):
    timestamp = NOW.replace(microsecond=120)
    rows = [(*pair, Decimal("-0.50"), timestamp) for pair in records] + [
        (text, text, None, None) for text in TEXTS
    ]
    source_df = table(
        spark, "a string, b string, amount decimal(14,2), at timestamp_ntz", rows
    )
    source_df = source_df.select("a", "amount", "at", "b")
    assert_rows_equal(
        write_csv(source_df, str(tmp_path_factory.mktemp("export"))), source_df
    )


def test_reads_large_file_with_large_field(spark):
    body = b'A,B\n"' + b'x""\n' * 200_000 + b'",0\n' + b'1,"y"\r\n' * 200_000
    valid_df = get_valid_records(
        read_csv_objects(make_lake_objects_df(spark, {"f": body}), {"a": "A"})
    )
    assert valid_df.selectExpr(
        "count(*)", "max(record_no)", "max(length(a))"
    ).first() == (200_001, 200_001, 600_000)


def test_read_csv_infers_schema_after_replacing_null_markers(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        'Id,Unit.Price,City,Unused\n1,NA,"a ""b""",\nN/A,2.5,7,null\n'
    )
    result_df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "decimal(2,1)",
        "string",
        "string",
    ]
    assert_rows_equal(
        result_df, [(1, None, 'a "b"', None), (None, Decimal("2.5"), "7", None)]
    )


def test_schema_inference_preserves_precision_and_leading_zeros(spark, tmp_path):
    long_id = "1234567890123456789"
    columns = [
        (
            "decimal(20,0)",
            [f"{long_id}0", f"{long_id}1"],
            [Decimal(f"{long_id}0"), Decimal(f"{long_id}1")],
        ),
        ("decimal(5,2)", ["-0.10", "120"], [Decimal("-0.10"), Decimal("120.00")]),
        ("boolean", ["true", "FALSE"], [True, False]),
        ("double", ["1.5e-7", "2"], [1.5e-7, 2.0]),
        *(
            ("string", raw, raw)
            for raw in (
                ["007", "7"],
                ["9" * 39, "1"],
                [f"{long_id}e3", "1"],
                ["1e999", "1"],
            )
        ),
    ]
    lines = ["abcdefgh", *zip(*(raw for _, raw, _ in columns))]
    (tmp_path / "values.csv").write_text("\n".join(map(",".join, lines)))
    result_df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        dtype for dtype, _, _ in columns
    ]
    assert result_df.collect() == list(zip(*(expected for _, _, expected in columns)))


def test_position_column_preserves_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    for name, numbers in {"a.csv": range(300), "b.csv": range(300, 2000)}.items():
        (tmp_path / name).write_text(
            "n\n" + "".join(f"{number}\n" for number in numbers)
        )
    assert values(
        read_csv(spark, str(tmp_path), position="place").orderBy("place"), "n"
    ) == list(range(2000))
