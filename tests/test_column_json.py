"""Single JSON objects in column layout, read in many small blocks."""

from __future__ import annotations

import json
import random

import pytest

from strata.sources.column_json import read_column_cells


def _read(spark, folder):
    """The cells of each file as (header, row key, value), sorted."""
    found = {}
    for row in read_column_cells(spark, str(folder)).collect():
        found.setdefault(row.file.rsplit("/", 1)[1], []).extend(
            (row.header, key, value) for key, value in json.loads(row.cells).items())
    return {file: sorted(cells, key=str) for file, cells in found.items()}


@pytest.mark.parametrize("indent, batch", [(None, "10000"), (1, "7"), (None, "1")])
def test_cells_across_blocks_and_texts_like_json(spark, small_blocks, tmp_path, indent, batch):
    """Made-up columns whose names, row keys and texts look like JSON themselves."""
    draw = random.Random(5)

    def text(most):
        return "".join(draw.choices(['"', "\\", "{", "}", "[", ",", ": ", ": {", ', "', "\n", "é", "x"],
                                    k=draw.choice([0, 3, most])))

    columns = {f"{name}{text(9)}": {f"{row}{text(5)}": draw.choice([row, None, 0.5, True, text(20), text(20),
                                                                     text(1500 * (row % 20 == 0)), [1, "a,b"]])
                                    for row in range(30 * (name != 3))} for name in range(5)}
    (tmp_path / "a.json").write_text(json.dumps(columns, indent=indent, ensure_ascii=False))
    (tmp_path / "b.json").write_text(' { "one" : { "1" : 5 } } \n')
    (tmp_path / "c.json").write_text(" { }\n")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = _read(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = sorted(((header, key, value) for header, cells in columns.items() for key, value in cells.items()),
                      key=str)
    assert found == {"a.json": expected, "b.json": [("one", "1", 5)]}


# Deliberately broken deliveries, made up for this test.
@pytest.mark.parametrize("text", [
    '{"a": {"0": 1}', '{"a": {"0": 1}}}', '{"a": {"0": 1}},', '{"a": {"0": 1},}', '{"a": {"0": 1,}}', '{"a": 1}',
    '{"a": {"0": 1}} {"b": {"0": 1}}', '{"a": {"0": 1}}, {"b": {"0": 1}}', '{"a": {"0": {"b": 1}}}', '"a": {"0": 1}}',
    '{"a": {"0": 1}, , "b": {"0": 1}}', '{"a": {"0": 1} "b": {"0": 1}}', '{"a": {"0": "1}}', '[{"a": 1}]', '{"a": {"0" 1}}'])
def test_broken_columns_fail(spark, tmp_path, text):
    from strata.sources.json_files import read_json_columns
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match="JSON|json"):
        read_json_columns(spark, str(tmp_path)).collect()
