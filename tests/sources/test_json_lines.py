"""Tests for the JSON Lines reader, using Python's JSON parser as the reference."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows_equal
from tillhouse.queries.files import json_files_landing
from tillhouse.sources.json_lines import read_json_lines


class RawJsonNumber(str):
    """The original text of an unquoted JSON number."""


def refuse(word: str):
    raise ValueError(word)


def reference_parse_line(line: bytes) -> tuple:
    try:
        record = json.loads(
            line.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return (True, *[None] * 5)

    def field_matches(name, pattern):
        return isinstance(record.get(name), str) and re.fullmatch(
            pattern, record[name], re.ASCII
        )

    def get_bigint(name):
        return (
            int(record[name])
            if field_matches(name, r"[+-]?\d+")
            and -(2**63) <= int(record[name]) < 2**63
            else None
        )

    def get_string(name):
        return record[name] if type(record.get(name)) is str else None

    amount = (
        Decimal(record["Amount"])
        if field_matches("Amount", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
        else None
    )
    in_range = amount is not None and abs(amount) < Decimal("999999999999.995")
    amount = amount.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
    return (
        False,
        get_bigint("OrderId"),
        get_bigint("CustomerId"),
        get_string("OrderDate"),
        amount,
        get_string("City"),
    )


@pytest.mark.parametrize("tables", ["typical_tables", "awkward_tables"])
def test_parsed_lines_match_python_json_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (lake_object["object_key"], line_no, *reference_parse_line(line))
        for lake_object in pq.read_table(f"{data_dir}/lake_objects.parquet").to_pylist()
        if re.fullmatch(r"raw/sales/.*\.json", lake_object["object_key"])
        for line_no, line in enumerate(lake_object["body"].split(b"\n"), start=1)
        if line
    ]
    assert {row[2] for row in expected} == {True, False}
    assert_rows_equal(json_files_landing(spark, data_dir), expected)


def test_read_json_lines_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"n": 1}\n')
    assert_rows_equal(read_json_lines(spark, str(tmp_path)), [(1,)])
    (tmp_path / "b.json").write_text('{"n": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json_lines(spark, str(tmp_path), "n int").collect()
