"""Tests for the disk usage of JSON outputs and intermediate files."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from tests.support import assert_same_rows
from tunerank.operators.lineage import materialize
from tunerank.sources import files
from tunerank.sources.json_dumps import write_json_array
from tunerank.sources.store import Store


@pytest.mark.overlap
def test_stored_json_table_is_compressed(spark, tmp_path):
    df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "struct(id % 7 AS popularity_artist) AS _source"
    )
    store = Store(spark, tmp_path)
    store.write_json("rows", df)
    assert_same_rows(store.read("rows"), store.write("plain", df))
    uncompressed_size = sum(
        len(json.dumps(row.asDict(recursive=True))) for row in df.collect()
    )
    assert (
        sum(part.stat().st_size for part in Path(store.path("rows")).glob("part-*"))
        < uncompressed_size / 5
    )


def test_part_files_are_deleted_during_concatenation(spark, tmp_path, monkeypatch):
    remaining_parts = []
    original_concatenate = files.concatenate

    def concatenate_spy(*args):
        original_concatenate(*args)
        remaining_parts.append(list(tmp_path.glob("*.parts/part-*")))

    monkeypatch.setattr(files, "concatenate", concatenate_spy)
    write_json_array(spark.range(50), str(tmp_path / "rows.json"), ["id"])
    assert remaining_parts == [[]]
    assert json.loads((tmp_path / "rows.json").read_text()) == [
        {"id": i} for i in range(50)
    ]


def test_uses_native_filesystem_concat_when_supported(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_can_concatenate", lambda *_: True)
    for name in "ab":
        (tmp_path / name).write_text(name)
    files.concatenate(
        spark, str(tmp_path), ["b", "a"], str(tmp_path / "joined"), pytest.fail
    )
    assert (tmp_path / "joined").read_text() == "ba"


@pytest.mark.overlap
def test_materialized_tables_compress_unique_keys(spark):
    materialized_df = materialize(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(
            Path(urlsplit(file).path).stat().st_size
            for file in materialized_df.inputFiles()
        )
        < 22 * 20_000
    )


@pytest.mark.parametrize("is_relinked", [False, True])
def test_uncompressed_json_array_is_written_only_once(
    spark, tmp_path, monkeypatch, is_relinked
):
    part_sizes = []
    original_concatenate = files.concatenate
    path = tmp_path / "rows.json"

    def concatenate_spy(*args):
        part_sizes.extend(
            part.stat().st_size for part in tmp_path.glob("*.parts/part-*")
        )
        original_concatenate(*args)

    monkeypatch.setattr(files, "concatenate", concatenate_spy)
    monkeypatch.setattr(files, "_can_concatenate", lambda *_: is_relinked)
    write_json_array(
        spark.range(30_000).selectExpr("id", "1 AS popularity_artist"),
        str(path),
        ["id"],
    )
    assert json.loads(path.read_text()) == [
        {"id": i, "popularity_artist": 1} for i in range(30_000)
    ]
    assert (sum(part_sizes) < path.stat().st_size / 4) != is_relinked
