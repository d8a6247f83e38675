"""JSON readers: round trips through hand-written files in every layout."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from strata.sources import json_files

# Two made-up customers with un-normalised headers, one NULL and one NaN.
RECORDS = [
    {"CLIENTNUM": 1, "Attrition_Flag": "Existing Customer", "Customer Age": 40,
     "Credit Limit": 1000.5, "Avg_Utilization_Ratio": None, "Legacy Score (A)": 0.5},
    {"CLIENTNUM": 2, "Attrition_Flag": "existing customer", "Customer Age": 51.0,
     "Credit Limit": 2000.0, "Avg_Utilization_Ratio": 0.1},
]


def _folder():
    return tempfile.mkdtemp(prefix="strata-json-test-")


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def _rows(df):
    return sorted((r.clientnum, r.attrition_flag, r.customer_age, r.credit_limit,
                   r.avg_utilization_ratio, r.gender) for r in df.collect())


EXPECTED = [(1, "Existing Customer", 40, 1000.5, None, None),
            (2, "existing customer", 51, 2000.0, 0.1, None)]


def test_records_layout(spark):
    folder = _folder()
    _write(folder, "a.json", json.dumps(RECORDS[:1]))
    _write(folder, "b.json", json.dumps(RECORDS[1:], indent=2))
    df = json_files.read_json_records(spark, folder)
    assert df.columns[:3] == ["clientnum", "attrition_flag", "customer_age"]
    assert len(df.columns) == 21
    assert _rows(df) == EXPECTED


def test_column_layout_missing_row_key_is_null(spark):
    folder = _folder()
    columns = {}
    for i, record in enumerate(RECORDS):
        for key, value in record.items():
            if value is not None:
                columns.setdefault(key, {})[str(i)] = value
    _write(folder, "c.json", json.dumps(columns))
    assert _rows(json_files.read_json_columns(spark, folder)) == EXPECTED


def test_lines_layout_skips_blank_lines(spark):
    folder = _folder()
    _write(folder, "l.jsonl", "\n".join(json.dumps(r) for r in RECORDS) + "\n\n")
    assert _rows(json_files.read_json_lines(spark, folder)) == EXPECTED


def test_malformed_line_fails(spark):
    folder = _folder()
    _write(folder, "l.jsonl", json.dumps(RECORDS[0]) + "\n{not json\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_lines(spark, folder).collect()


def test_any_layout_mixes_files(spark):
    folder = _folder()
    _write(folder, "a.json", json.dumps(RECORDS[:1]))
    _write(folder, "b.jsonl", json.dumps(RECORDS[1]) + "\n")
    assert _rows(json_files.read_json_any_layout(spark, folder)) == EXPECTED
    columns = {k: {"7": v} for k, v in RECORDS[0].items()}
    other = _folder()
    _write(other, "c.json", json.dumps(columns))
    _write(other, "d.jsonl", json.dumps(RECORDS[1]) + "\n")
    assert _rows(json_files.read_json_any_layout(spark, other)) == EXPECTED


def test_unknown_layout_fails(spark):
    folder = _folder()
    _write(folder, "x.json", "clientnum,age\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_any_layout(spark, folder).collect()


def test_colliding_headers_fail(spark):
    folder = _folder()
    _write(folder, "a.json", json.dumps([{"clientnum": 1, "Customer Age": 3, "customer-age": 4}]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_records(spark, folder).collect()


def test_fractional_integer_fails(spark):
    folder = _folder()
    _write(folder, "a.json", json.dumps([{"clientnum": 1, "customer_age": 3.5}]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_records(spark, folder).collect()


# Deliberately broken deliveries, made up for these tests.
@pytest.mark.parametrize("text", ['{"CLIENTNUM": 1}{"CLIENTNUM": 2}', '{"CLIENTNUM": 1} and more',
                                  '{"CLIENTNUM": 1}, {"CLIENTNUM": 2}'])
def test_a_line_with_more_than_a_record_fails(spark, text):
    folder = _folder()
    _write(folder, "a.json", text + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_lines(spark, folder).collect()


def test_lines_of_white_space_are_no_records(spark):
    folder = _folder()
    _write(folder, "a.json", '{"CLIENTNUM": 1}\n\t\n  \r\n{"CLIENTNUM": 2}\r\n')
    assert json_files.read_json_lines(spark, folder).count() == 2


def test_a_second_array_in_a_file_fails(spark):
    folder = _folder()
    _write(folder, "a.json", '[{"CLIENTNUM": 1}]\n[{"CLIENTNUM": 2}]')
    with pytest.raises((PySparkException, Py4JJavaError)):
        json_files.read_json_records(spark, folder).collect()


def test_lines_that_begin_with_an_empty_record_are_still_lines(spark):
    folder = _folder()
    _write(folder, "a.json", '{}\n{"CLIENTNUM": null}\n{"CLIENTNUM": 2}\n')
    _write(folder, "b.json", '[{"CLIENTNUM": 3}]')
    found = [r.clientnum for r in json_files.read_json_any_layout(spark, folder).collect()]
    assert sorted(found, key=str) == [2, 3, None, None]


def test_files_of_any_layout_are_read_in_blocks(spark, small_blocks):
    folder, ids = _folder(), range(60)
    _write(folder, "a.json", "\n".join(json.dumps({"CLIENTNUM": i, "Gender": "F" * 90}) for i in ids))
    _write(folder, "b.json", json.dumps([{"CLIENTNUM": 100 + i, "Gender": "M" * 90} for i in ids]))
    _write(folder, "c.json", json.dumps({"CLIENTNUM": {str(i): 200 + i for i in ids}}))
    found = (json_files.read_json_any_layout(spark, folder)
             .select("clientnum", F.spark_partition_id().alias("part")).collect())
    assert sorted(r.clientnum for r in found) == [k + i for k in (0, 100, 200) for i in ids]
    for first in (0, 100):
        assert len({r.part for r in found if first <= r.clientnum < first + 60}) > 5
