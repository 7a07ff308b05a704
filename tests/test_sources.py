"""Tests for the table and JSON readers and the output store."""

import json
import math
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.brute_force import read_table_rows
from tests.support import make_arrow_table, assert_same_rows, collect_by_key
from tunerank.operators.relational import create_small_df
from tunerank.plans import ingest, judging
from tunerank.session import derived_session
from tunerank.sources.json_arrays import parse_json_arrays
from tunerank.sources.json_blocks import BLOCK_BYTES
from tunerank.sources.json_dumps import scan_json_dump
from tunerank.sources.rank_files import scan_rank_pairs, write_rank_pairs
from tunerank.sources.store import Store
from tunerank.sources.tables import edge_fields, read_table

# Synthetic JSON bodies, most of them intentionally malformed.
EDGE_CASE_BODIES = [
    '[{"id": "a", "id": "b", "name": "x", "name": 1, "pl_count": "1", "pl_count": 2e3}]',
    '[{"ID": "a", "\\u0069d_2": "\\ud83c\\udfb5\\n", "pl_count": 123456789012345678901234567890123456789012}]',
    '[{"id": {"a": 1, "a": 2}, "id_2": "kept", "pl_count": true}, {"id": "next"}]',
    '[{"pl_count": 0.1}, {"pl_count": -0}, {"pl_count": 1E-400}, {"pl_count": 0.30000000000000004}]',
    " \n[ ]\t",
    " ",
    "[{'id': 'a'}]",
    '[{"pl_count": NaN}]',
    '[{"pl_count": 01}]',
    '[{"id": "a"},]',
    '[{"id": "a"}] trailing',
    '[{"id": "a"}]]',
    '[{"id": "a"}], [{"_end": "x"}]]',
    '[{"id": "a"}, []]',
    '[{"id": "a"}, "", {"id": "b"}]',
    '[[{"id": "a"}]]',
    '[{"id": "line\nbreak"}]',
    '[{"id": "unclosed\n, "name": "x"}]',
    '[{"id": ["a"., "b"]}]',
    '"[]"',
]

values = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
objects = st.dictionaries(
    st.sampled_from(["id", "id_2", "pl_count", "name", "other"]),
    values | st.lists(values),
)
complete_bodies = st.lists(objects, max_size=4).map(json.dumps)
truncated_bodies = st.tuples(complete_bodies, st.integers(0, 60)).map(
    lambda pair: pair[0][: pair[1]]
)


def reference_parse(body: str) -> list[tuple]:
    try:
        items = json.loads(body, parse_int=float, parse_constant=int)
    except ValueError:
        items = None
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return [(-1, "bad_file", None, None, None, None)]
    schema = {"id": str, "id_2": str, "pl_count": float, "name": str}
    return [
        (
            i,
            "ok",
            *(
                item[name] if isinstance(item.get(name), dtype) else None
                for name, dtype in schema.items()
            ),
        )
        for i, item in enumerate(items)
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@example(EDGE_CASE_BODIES)
@given(st.lists(complete_bodies | truncated_bodies, min_size=15, max_size=25))
def test_parse_json_arrays_matches_python_parser(spark, bodies):
    parsed_df = parse_json_arrays(
        create_small_df(spark, enumerate(bodies), "file int, body string"),
        edge_fields("artists"),
    )
    expected = [
        (file_id, *row)
        for file_id, body in enumerate(bodies)
        for row in reference_parse(body)
    ]
    assert [
        tuple(row) for row in parsed_df.orderBy("file", "item_pos").collect()
    ] == expected


def test_load_export_files_loads_valid_and_quarantines_malformed_files(spark, tmp_path):
    bodies = {
        "albums/day 1.json": '[{"id": "b1",\n "name": "Blü"}]',
        "tracks/cut.json": '[{"id": "t1"',
        "tracks/empty.json": "",
        "tracks/good.json": '[{"id": "t1", "popularity": 3}, {"id": "t2"}]',
    }
    for name, body in bodies.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body, encoding="utf-8")
    ingest.load_export_files(spark, tmp_path / "in", tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    assert collect_by_key(store.read("quarantine"), "file_id", "body") == {
        1: '[{"id": "t1"',
        2: "",
    }
    assert collect_by_key(store.read("tracks"), "id", "popularity") == {
        "t1": 3.0,
        "t2": None,
    }
    assert collect_by_key(store.read("albums"), "id", "name") == {"b1": "Blü"}
    assert store.read("artists").isEmpty()


def test_reads_edge_list_from_json_array(spark, small_dir, tmp_path):
    rows = [
        row
        for row in read_table_rows(small_dir, "albums")
        if row["pl_count"] == row["pl_count"]
    ]
    (tmp_path / "albums.json").write_text(json.dumps(rows))
    expected = make_arrow_table(
        "albums", ({**row, "seq": i} for i, row in enumerate(rows))
    )
    assert_same_rows(read_table(spark, tmp_path, "albums"), expected, tolerance=0)


@pytest.mark.overlap
@pytest.mark.parametrize("layout", ["one line", "indented", "lines", "empty"])
def test_json_dump_preserves_order_across_splits(spark, tmp_path, layout):
    names = ['}"},{"', "{{", "\\", '\\"}', "}]", " é\n🎵 ", "", None] * (
        0 if layout == "empty" else 12
    )
    weights = [math.nan, math.inf, -math.inf, 0.1 + 0.2, None]
    rows = [
        {"id": str(i), "name": name, "pl_count": weights[i % 5]}
        for i, name in enumerate(names)
    ]
    objects = [{"nested": {"deeper": [{}, "}"]}} | row for row in rows]
    text = json.dumps(
        objects, indent=2 if layout == "indented" else None, ensure_ascii=False
    )
    (tmp_path / "dump").write_text(
        "\r\n".join(map(json.dumps, objects)) if layout == "lines" else text, "utf-8"
    )
    session = derived_session(spark, {"spark.sql.files.maxPartitionBytes": "701"})
    actual_df = scan_json_dump(session, f"{tmp_path}/dump", edge_fields("albums"))
    assert_same_rows(
        actual_df,
        make_arrow_table("albums", (row | {"seq": i} for i, row in enumerate(rows))),
        tolerance=0,
    )


@pytest.mark.overlap
def test_json_dump_preserves_order_across_blocks_and_files(spark, tmp_path):
    names = ["plain", '}, {"id": "\\', "{{{", '\\"}', "é}" * BLOCK_BYTES]
    rows = [
        {"id": f"b{i}", "name": names[i % 4 if i % 700 else -1]} for i in range(4000)
    ]
    for filename, file_rows in {"a": rows[:2500], "b": [], "c": rows[2500:]}.items():
        objects = [row | {"nested": [{"deeper": {}}] * 2} for row in file_rows]
        (tmp_path / filename).write_text(
            json.dumps(objects, ensure_ascii=False), "utf-8"
        )
    session = derived_session(spark, {"spark.sql.files.maxPartitionBytes": "100k"})
    actual_df = scan_json_dump(session, str(tmp_path), edge_fields("albums")).select(
        "seq", "id", "name"
    )
    assert sorted(actual_df.collect()) == [
        (i, row["id"], row["name"]) for i, row in enumerate(rows)
    ]


# Synthetic dumps, all intentionally malformed.
@pytest.mark.overlap
@pytest.mark.parametrize(
    "text",
    [
        '[{"id": "a"}, {"id": "b',
        "[{} {}]",
        "[{}, 1, {}]",
        "[{}]}",
        '{}\n{"id"',
        "{} {}",
    ],
)
def test_rejects_malformed_json_dump(spark, tmp_path, text):
    (tmp_path / "dump").write_text(text)
    with pytest.raises(ValueError, match="not a JSON array of objects, nor JSON Lines"):
        scan_json_dump(spark, f"{tmp_path}/dump", edge_fields("albums"))


@pytest.mark.overlap
def test_stored_judgements_round_trip_as_saved_hits(spark, odd_dir, tmp_path):
    stored_df = judging.judgements_load_or_compute(spark, odd_dir, tmp_path / "out")
    shutil.copytree(
        Store(spark, tmp_path / "out").path("judgements"), tmp_path / "judgements.json"
    )
    reloaded_df = read_table(spark, tmp_path, "saved_hits").select(
        "word", "_id", "_score", "_source.*"
    )
    assert_same_rows(reloaded_df, stored_df.select(reloaded_df.columns), tolerance=0)


def test_read_table_rejects_malformed_json_and_missing_columns(spark, tmp_path):
    (tmp_path / "albums.json").write_text('[{"id": "b1"}')
    with pytest.raises(ValueError, match="albums.json is not a JSON array"):
        read_table(spark, tmp_path, "albums")
    pq.write_table(
        make_arrow_table("artists", []).drop_columns("id_2"),
        tmp_path / "artists.parquet",
    )
    with pytest.raises(ValueError, match="lacks the columns id_2"):
        read_table(spark, tmp_path, "artists")


def test_rank_pairs_round_trip_in_order_across_files(spark, tmp_path):
    pairs = [
        [1.0, 'q"uote\\'],
        [0.1 + 0.2, "b\n"],
        [1e-5, "é"],
        [1e-5, "a"],
        [1e-5, "a"],
        [5e-324, ""],
        [0.0, "]"],
    ]
    rows = [("tracks", *pair) for pair in reversed(pairs)] + [("albums", 0.5, "b1")]
    write_rank_pairs(
        create_small_df(spark, rows, "entity string, rank_value double, id string"),
        f"{tmp_path}/ranks",
        3,
    )
    files = sorted((tmp_path / "ranks" / "entity=tracks").glob("*/part-*"))
    assert [json.loads(file.read_text(encoding="utf-8")) for file in files] == [
        pairs[:3],
        pairs[3:6],
        pairs[6:],
    ]

    actual = (
        scan_rank_pairs(spark, f"{tmp_path}/ranks")
        .orderBy("entity", "file_pos")
        .collect()
    )
    assert actual == [
        ("albums", 0, 0.5, "b1"),
        *(("tracks", i, *pair) for i, pair in enumerate(pairs)),
    ]
    assert scan_rank_pairs(spark, str(files[2]), "tracks").collect() == [
        ("tracks", 0, 0.0, "]")
    ]


@pytest.mark.overlap
def test_reads_large_rank_file_in_splits(spark, tmp_path):
    ids = ["[", "[[", "]]", '"[', "\\", '\\"],[', "", "é ね\n", "plain", None]
    pairs = [[1 / (i + 1), ids[i % len(ids)]] for i in range(200)]
    (tmp_path / "a.json").write_text(
        json.dumps(pairs[:120], ensure_ascii=False), encoding="utf-8"
    )
    (tmp_path / "b.json").write_text(" [ ]\n")
    (tmp_path / "c.json").write_text(json.dumps(pairs[120:], indent=2) + "\n")
    session = derived_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    actual = scan_rank_pairs(session, str(tmp_path), "tracks").collect()
    assert sorted(actual) == [("tracks", i, *pair) for i, pair in enumerate(pairs)]


@pytest.mark.overlap
@pytest.mark.parametrize(
    "text",
    [
        "[",
        '[[1,"a"]',
        '[[1,"a"],[2,"b',
        '[[1,"a"][2,"b"]]',
        '[[1,"a"]][[2,"b"]]',
        '[[1,"a"]]]',
        '{"a":[[1]]}',
    ],
)
def test_rejects_malformed_rank_file(spark, tmp_path, text):
    # The inputs are intentionally malformed.
    (tmp_path / "ranks.json").write_text(text)
    with pytest.raises(ValueError, match="not a JSON array of arrays"):
        scan_rank_pairs(spark, str(tmp_path / "ranks.json"), "tracks")


def test_overwriting_source_table_does_not_break_existing_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    original_df = store.write("numbers", spark.range(3))
    store.write("numbers", original_df.filter("id > 0"))
    assert (original_df.count(), Store(spark, tmp_path).read("numbers").count()) == (
        3,
        2,
    )


def test_uncommitted_write_is_ignored(spark, tmp_path):
    store = Store(spark, tmp_path)

    def simulate_interrupted_write() -> None:
        with pytest.raises(KeyboardInterrupt), store.new_parts("index") as parts:
            parts.write("numbers", spark.range(9))
            raise KeyboardInterrupt

    simulate_interrupted_write()
    assert not store.has("index")
    with store.new_parts("index") as parts:
        parts.write("numbers", spark.range(3))
    simulate_interrupted_write()
    assert store.parts("index").read("numbers").count() == 3


def test_stored_judgements_are_reused_unless_forced(
    spark, odd_dir, empty_dir, tmp_path
):
    original_df = judging.judgements_load_or_compute(spark, odd_dir, tmp_path)
    assert_same_rows(
        judging.judgements_load_or_compute(spark, "/no/such/folder", tmp_path),
        original_df,
        tolerance=0,
    )
    line = (
        next(Path(Store(spark, tmp_path).path("judgements")).glob("part-*"))
        .read_bytes()
        .split(b"\n")[0]
    )
    assert "point" in json.loads(line)["_source"]
    assert judging.judgements_load_or_compute(
        spark, empty_dir, tmp_path, force=True
    ).isEmpty()
