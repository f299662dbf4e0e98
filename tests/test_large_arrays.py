"""Large array files against Python's parser.  All products are made up for the test."""

import json
import random
import tracemalloc

import pyarrow as pa
import pytest

from prodflow.sources import large_arrays as L


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Files are read in blocks of 4,000 bytes and chunks of 200."""
    monkeypatch.setattr(L, "CHUNK_BYTES", 200)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def products(n):
    rng = random.Random(4)
    texts = ['a } b', '{"x": [', '\\', 'end\\\\"', '14" wide', "}],\n[{", "é ☃", "", "\\\"}", "}" * 300]
    made = lambda k: {"laptop_ID": k, "Company": rng.choice(texts), "specs": {"storage": [{"kind": "ssd", "gb": 5}] * rng.randint(0, 3), "a}": {}},
                      "tags": [rng.choice(texts) for _ in range(rng.randint(0, 4))]}
    return [made(k) for k in range(n)] + [{}, {"long": '"}{' * 2000}, {}]


@pytest.mark.parametrize("layout", [{"indent": 2}, {"separators": (",", ":"), "ensure_ascii": False}])
def test_elements_equal_parsed_file(spark, tmp_path, small_blocks, layout):
    expected = products(50)
    (tmp_path / "export.json").write_text(" \n" + json.dumps(expected, **layout) + "\n\n", encoding="utf-8")
    (tmp_path / "other.json").write_text("[ ]")
    rows = L.scan_large_json_arrays(spark, str(tmp_path)).collect()
    assert all(r.file_name.endswith("export.json") for r in rows)
    found = {r.position: json.loads(r.element) for r in rows}
    assert len(rows) == len(expected) and [found[k] for k in range(len(expected))] == expected


@pytest.mark.parametrize("text", ['[{"a": 1}', '[{"a": 1}]}', '[{"a": "1}]'])
def test_refuses_open_arrays(spark, tmp_path, text):
    (tmp_path / "export.json").write_text(text)
    with pytest.raises(ValueError, match="not one JSON array"):
        L.scan_large_json_arrays(spark, str(tmp_path))


@pytest.mark.parametrize("text", [
    "{}", '[{"a": 1}, 5]', '[7, {"a": 1}]', '[{"a": 1} {"b": 2}]', '[{"a": 1}] [{"a": 1}]', '[[{"a": 1}]]', '[{"a": 1}, [2]]', '[{"a": 1},]', '["{}"]'])
def test_refuses_other_elements(text):
    chunk = [["f"], [0], [0], [(text + "}").encode()], [False], [0], [0]]
    with pytest.raises(ValueError, match="not an array of objects"):
        list(L._elements([pa.RecordBatch.from_arrays(list(map(pa.array, chunk)), list("abcdefg"))]))


def test_copies_one_chunk_at_a_time():
    chunks, element = 24, b'{"text": "' + b"x" * (1 << 20) + b'"}'
    own = [["f"] * chunks, [0] * chunks, list(range(chunks)), [(b"," if k else b"[") + element for k in range(chunks)],
           [False] * chunks, [int(k > 0) for k in range(chunks)], list(range(chunks))]
    batch = pa.RecordBatch.from_arrays(list(map(pa.array, own)), list("abcdefg"))
    tracemalloc.start()
    found = sum(rows.num_rows for rows in L._elements([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == chunks and peak < 12 * len(element)
