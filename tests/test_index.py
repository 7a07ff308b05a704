"""Tests for stored index consistency across rebuilds and upserts."""

import math
from datetime import datetime

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    write_tables,
)
from tunerank.cli import JOBS
from tunerank.functions.scores import point_score
from tunerank.operators.postings import TextIndex
from tunerank.operators.relational import create_small_df
from tunerank.operators.track_index import TrackIndex
from tunerank.plans import indexing, indexing_sql, searches, searches_sql
from tunerank.sources.store import Store


@pytest.fixture(scope="module")
def upserted(spark, odd_dir, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("index"))
    return store, indexing.upsert_track_index(spark, odd_dir, store.root)


def test_point_score_skips_null_and_zero_factors(spark):
    rows = [
        (1, 2.0, 3.0),
        (2, None, 3.0),
        (3, 0.0, None),
        (4, 1e-200, 1e-200),
        (5, math.nan, 0.0),
    ]
    factors_df = create_small_df(spark, rows, "id int, a double, b double")
    points = collect_by_key(
        factors_df.withColumn("point", point_score(["a", "b"])), "id", "point"
    )
    assert math.isnan(points.pop(5))
    assert points == {1: 6.0, 2: 3.0, 3: 1.0, 4: 0.0}


def test_upsert_updates_postings_and_statistics(upserted, odd_dir):
    store, _ = upserted
    index = indexing.get_or_build_index(store, odd_dir)
    rebuilt_index = TextIndex.build(index.documents)
    for table_name in ("postings", "terms", "fields"):
        assert_same_rows(
            getattr(index.text, table_name), getattr(rebuilt_index, table_name)
        )


def test_document_upsert_is_idempotent(spark, upserted, odd_dir):
    store, first_run_df = upserted
    second_run_df = indexing.upsert_track_index(spark, odd_dir, store.root)
    assert_same_rows(
        second_run_df.drop("action"), first_run_df.drop("action"), tolerance=0
    )
    assert second_run_df.filter("action = 'inserted'").isEmpty()


def test_postings_refresh_is_idempotent(spark, odd_dir, tmp_path):
    assert not indexing.refresh_postings(spark, odd_dir, tmp_path).isEmpty()
    assert indexing.refresh_postings(spark, odd_dir, tmp_path).isEmpty()


def test_rebuild_removes_stale_documents(spark, tmp_path):
    for name in ("old", "new"):
        data_dir = write_tables(
            tmp_path / name, tracks=[{"seq": 0, "id": name, "name": name}]
        )
        indexing.build_track_index(spark, data_dir, tmp_path / "out")
    index = indexing.get_or_build_index(Store(spark, tmp_path / "out"), data_dir)
    assert collect_by_key(index.documents, "id", "point") == {"new": 1.0}
    assert collect_by_key(index.text.postings, "term", "id") == {"new": "new"}


@pytest.mark.overlap
@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("upsert_track_index", "stream_track_upserts"),
        ("stream_track_upserts", "refresh_postings"),
    ],
)
def test_search_sees_updates_from_all_index_writers(spark, tmp_path, first, second):
    def make_update(day: int, track_id: str, name: str) -> dict:
        return {
            "update_id": day,
            "changed_at": datetime(2024, 3, day),
            "id": track_id,
            "name": name,
        }

    store = Store(spark, tmp_path / "out")
    tracks = [{"seq": 0, "id": "t", "name": "old"}]
    updates_by_job = {
        first: [make_update(5, "t", "renamed"), make_update(6, "z", "added")],
        second: [make_update(1, "t", "outdated"), make_update(7, "a", "later")],
    }
    for job, updates in updates_by_job.items():
        JOBS[job](
            spark,
            write_tables(tmp_path / job, tracks=tracks, track_updates=updates),
            store.root,
        )

    requests = [
        {"keywords": word} for word in ("old", "renamed", "added", "outdated", "later")
    ]
    hits_df = searches.search_top_hits(
        spark, write_tables(tmp_path / "log", search_requests=requests), store.root
    )
    assert collect_by_key(hits_df, "word", "_id") == {
        "renamed": "t",
        "added": "z",
        "later": "a",
    }
    assert collect_by_key(TrackIndex.open(store).documents, "id", "id_ind") == {
        "t": 0,
        "z": 1,
        "a": 2,
    }


@pytest.mark.overlap
def test_search_on_updated_index_matches_full_rebuild(spark, odd_dir, tmp_path):
    merged_tracks = run_duckdb_query(
        indexing_sql.UPSERT_TRACK_INDEX, odd_dir
    ).to_pylist()
    data_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"tracks": merged_tracks}
    )
    statement = f"""SELECT hits.*, name, name_artist, name_album, point FROM ({searches_sql.SEARCH_TOP_HITS}) AS hits
                    JOIN ({indexing_sql.BUILD_TRACK_INDEX}) ON _id = id"""
    assert_same_rows(
        searches.search_stored_index(spark, odd_dir),
        run_duckdb_query(statement, data_dir),
    )
