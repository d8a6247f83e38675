"""Single JSON arrays read in many small blocks."""

from __future__ import annotations

import json
import random

import pytest

from strata.sources.large_json import read_record_texts


def test_records_across_blocks_and_braces_in_texts(spark, small_blocks, tmp_path):
    """Made-up records whose texts look like JSON themselves."""
    draw = random.Random(8)
    records = [{"k": k, "text": "".join(draw.choices(['"', "\\", "{", "}", "[", "]", ",", "\n", "é", "x"],
                                                     k=draw.choice([0, 5, 30, 3000 * (k % 50 == 0)])))}
               for k in range(400)]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=1, ensure_ascii=False))
    (tmp_path / "b.json").write_text(" [ ]\n")
    found = read_record_texts(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 10
    read = sorted((json.loads(r.value) for r in found.collect()), key=lambda r: r["k"])
    assert read == records


@pytest.mark.parametrize("text", ['[{"a": 1}', '[{"a": "x}]', '[{"a": 1} {"a": 2}]', '{"a": 1}]', '[{"a": 1}]}',
                                  '[{"a": 1}, ]', '[{"a": 1}][{"a": 1}]', "[1]", '[{"a": {"b": 1}}]'])
def test_broken_documents_fail(spark, tmp_path, text):
    from strata.sources.json_files import _record_maps_from_lines
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match="JSON|json"):
        _record_maps_from_lines(read_record_texts(spark, str(tmp_path))).collect()
