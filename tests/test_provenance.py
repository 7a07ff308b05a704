"""Tests that stored outputs track their dependencies and that stale outputs are rebuilt or rejected."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx
from tests.support import make_arrow_table, collect_by_key, write_tables
from tunerank.operators.track_index import TrackIndex
from tunerank.plans import indexing, judging, training
from tunerank.sources.provenance import Provenance, StaleOutputError, file_fingerprint
from tunerank.sources.store import OBJECT_FILE, Store

RENAME_UPDATES = [
    {
        "update_id": 1,
        "changed_at": datetime(2024, 3, 1),
        "id": "t1",
        "name": "green sky",
    }
]


def make_edge_list(prefix: str, *names: str) -> list[dict]:
    node_ids = [f"{prefix}{i}" for i in range(1, len(names) + 1)]
    return [
        {
            "seq": i,
            "id": node_id,
            "id_2": node_ids[i - 1],
            "pl_count": 1.0,
            "name": name,
            "artists": "a1",
            "albums": "b1",
        }
        for i, (node_id, name) in enumerate(zip(node_ids, names))
    ]


def write_small_catalogue(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        tracks=make_edge_list("t", "blue sky", "red sky", "blue night"),
        artists=make_edge_list("a", "sky"),
        albums=make_edge_list("b", "night"),
        saved_ranks=[{"entity": "artists", "id": "a1", "rank_value": 0.5}],
        track_updates=RENAME_UPDATES,
        search_requests=[{"request_id": 1, "keywords": "sky"}],
    )


def replace_table(data_dir: str, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")


def list_paths(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


def test_upstream_changes_invalidate_downstream_outputs(spark, tmp_path):
    data_dir = write_small_catalogue(tmp_path / "in")
    store = Store(spark, tmp_path / "out")
    provenance = Provenance(store, data_dir)
    store.write_object("outside", 1)
    store.write_object("first", 2, provenance.sources("input/tracks", size=3))
    store.write_object("second", 3, provenance.sources("first", "outside"))
    assert all(
        map(provenance.is_current, ("outside", "first", "second"))
    ) and not provenance.is_current("missing")
    assert not provenance.is_current("first", provenance.sources(size=4))

    store.write_object("outside", 1)
    assert provenance.is_current("second")
    Path(store.path("outside"), OBJECT_FILE).write_text("7")
    replace_table(data_dir, "tracks", [])
    assert Provenance(store, data_dir).changes("second") == ["input/tracks", "outside"]
    assert Provenance(store, str(tmp_path / "elsewhere")).changes("second") == [
        "outside"
    ]
    with pytest.raises(StaleOutputError, match="outside"):
        provenance.require_current("second")


def test_directory_fingerprint_changes_when_files_change(spark, tmp_path):
    fingerprints = [file_fingerprint(spark, str(tmp_path))]
    for name, text in (("a", "1"), ("b", "1"), ("b", "22")):
        (tmp_path / name).write_text(text)
        fingerprints.append(file_fingerprint(spark, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 4
        and file_fingerprint(spark, str(tmp_path)) == fingerprints[-1]
    )


@pytest.mark.overlap
def test_tuning_and_saved_judgements_are_recomputed_when_hits_change(spark, tmp_path):
    def make_hits(scale: float) -> list[dict]:
        return [
            {
                "seq": i,
                "word": f"w{i}",
                "_id": "t",
                "_score": scale * (i % 7),
                "_source": {"point": 1.0},
            }
            for i in range(30)
        ]

    def compute_cv_mse() -> float:
        judging.judgements_load_or_compute(spark, data_dir, tmp_path / "out")
        return (
            training.tune_model_parameters(
                spark, data_dir, tmp_path / "out", {"n_estimators": [1]}
            )
            .first()
            .cv_mse
        )

    data_dir = write_tables(tmp_path / "in", saved_hits=make_hits(1))
    initial_mse = compute_cv_mse()
    assert (
        compute_cv_mse() == initial_mse
        and len(list((tmp_path / "out" / "tuning").iterdir())) == 1
    )
    replace_table(data_dir, "saved_hits", make_hits(10))
    assert compute_cv_mse() == approx(100 * initial_mse, rel=0.01)


@pytest.mark.overlap
def test_track_changes_refresh_term_statistics_and_preserve_upserts(spark, tmp_path):
    data_dir = write_small_catalogue(tmp_path / "in")
    store = Store(spark, tmp_path / "out")
    indexing.upsert_track_index(spark, data_dir, store.root)
    indexing.index_postings(spark, data_dir, store.root)
    replace_table(data_dir, "tracks", make_edge_list("t", "dawn", "dawn dawn"))
    assert collect_by_key(
        indexing.term_statistics(spark, data_dir, store.root), "term", "total_tf"
    ) == {"dawn": 3}
    assert collect_by_key(store.parts("text_index").read("terms"), "term", "df") == {
        "dawn": 2
    }
    assert collect_by_key(TrackIndex.open(store).updates(), "id", "name") == {
        "t1": "green sky"
    }
