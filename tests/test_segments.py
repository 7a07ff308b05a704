"""Tests for the segmented index: incremental writes, partition pruning, compaction and retention."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_by_key
from tunerank.operators.documents import latest_updates
from tunerank.operators.lineage import materialize
from tunerank.operators.postings import TextIndex
from tunerank.operators.relational import create_small_df
from tunerank.operators.search import SearchBatch
from tunerank.operators.segments import SEGMENTS_PER_MERGE, find_merge_start
from tunerank.operators.track_index import INDEX, TrackIndex
from tunerank.schemas import TABLES
from tunerank.sources.keyed_tables import KeyLookup, write_bucketed
from tunerank.sources.store import MARKER, Store

LARGE_CATALOGUE_SIZE = 150_000


class InterruptedStore(Store):
    """A store that raises after writing a version's data files but before writing its commit marker."""

    @contextmanager
    def new_version(self, *args, **description):
        with super().new_version(*args, **description) as version_dir:
            yield version_dir
            raise KeyboardInterrupt


def make_empty_ranks_df(spark):
    return create_small_df(spark, [], "entity string, id string, page_rank double")


def make_catalogue(spark, size: int):
    """Generate synthetic tracks, a third of which share a term and an artist."""
    return spark.range(size).selectExpr(
        "concat('t', id) AS id",
        "concat('w', id, IF(id % 3 = 0, ' love', ' song')) AS name",
        "concat('a', IF(id % 3 = 0, 0, id div 9)) AS artists",
        "concat('band', id div 9) AS name_artist",
        "concat('b', id div 5) AS albums",
        "string(NULL) AS name_album",
        *(f"1D AS popularity{suffix}" for suffix in ("", "_artist", "_album")),
    )


def merge_updates(index: TrackIndex, spark, *updates: dict) -> TrackIndex:
    schema = TABLES["track_updates"]
    updates_df = create_small_df(
        spark,
        [[update.get(name) for name in schema.names] for update in updates],
        schema,
    )
    return index.merge(
        index.accept(materialize(latest_updates(updates_df))),
        make_empty_ranks_df(spark),
    )


def update(
    update_id: int, track_id: str, name: str | None, day: int = 1, **fields
) -> dict:
    return {
        "update_id": update_id,
        "changed_at": datetime(2024, 3, day),
        "id": track_id,
        "name": name,
        **fields,
    }


def get_directory_size(directory: str) -> int:
    return sum(
        path.stat().st_size for path in Path(directory).rglob("*") if path.is_file()
    )


def count_scanned_files(df) -> int:
    """Count the files scanned by the physical plan after partition pruning."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return sum(
        scans.apply(i).selectedPartitions().totalNumberOfFiles()
        for i in range(scans.size())
    )


def assert_matches_rebuilt_index(index: TrackIndex) -> None:
    rebuilt = TextIndex.build(index.documents)
    for table_name in ("postings", "terms", "fields"):
        assert_same_rows(getattr(index.text, table_name), getattr(rebuilt, table_name))


@pytest.mark.overlap
def test_large_index_writes_incrementally_and_prunes_search_scans(spark, tmp_path):
    base = TrackIndex.build(
        Store(spark, tmp_path),
        make_catalogue(spark, LARGE_CATALOGUE_SIZE),
        make_empty_ranks_df(spark),
    )
    merge_updates(base, spark, update(1, "t7", "renamed"), update(2, "new", "w8 added"))
    index = TrackIndex.open(Store(spark, tmp_path))
    assert (
        get_directory_size(index.version.folder)
        < get_directory_size(base.version.folder) / 200
    )

    queries_df = create_small_df(spark, [("w7 renamed",), ("w8",)], "word string")
    hits_df = SearchBatch(queries_df, index.text).top_k_hits()
    assert collect_by_key(hits_df, "_id", "word") == {
        "t7": "w7 renamed",
        "t8": "w8",
        "new": "w8",
    }

    terms_df = create_small_df(spark, [("w7",), ("w8",)], "term string")
    postings_df = base.text.holding(terms_df).postings
    assert (
        count_scanned_files(postings_df) <= count_scanned_files(base.text.postings) / 6
    )
    assert (
        "In(term, [w"
        in postings_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .toString()
    )
    assert (
        count_scanned_files(base.find(hits_df.select("_id")))
        <= count_scanned_files(base.documents) / 4
    )


@pytest.mark.overlap
def test_interrupted_merge_leaves_retained_versions_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    base = TrackIndex.build(store, make_catalogue(spark, 5), make_empty_ranks_df(spark))
    index = merge_updates(base, spark, update(1, "t1", "first"))
    with pytest.raises(KeyboardInterrupt):
        merge_updates(
            TrackIndex.open(InterruptedStore(spark, tmp_path)),
            spark,
            update(2, "t1", "second"),
        )

    names = [
        collect_by_key(TrackIndex.open(store, version).documents, "id", "name")["t1"]
        for version in (0, 1, None)
    ]
    assert names == ["w1 song", "first", "first"]
    with pytest.raises(RuntimeError, match="newer version"):
        merge_updates(base, spark)
    assert merge_updates(index, spark).generation == 2
    store.retire(INDEX, keep=2)
    assert sorted(path.name for path in (tmp_path / INDEX).iterdir()) == [
        "v000001",
        "v000002",
        "v000004",
    ]
    with pytest.raises(FileNotFoundError, match="version 0"):
        TrackIndex.open(store, 0)


@pytest.mark.overlap
@pytest.mark.parametrize(
    "keys", [[], ["k5"], [None, "k5"], ["x" * 300], [f"k{i}" for i in range(0, 900, 3)]]
)
def test_key_lookup_returns_all_matching_rows(spark, tmp_path, keys):
    rows = [(key,) for key in (None, "x" * 300, *(f"k{i}" for i in range(900)))]
    stored_df, _ = write_bucketed(
        Store(spark, tmp_path),
        "rows",
        create_small_df(spark, rows, "key string"),
        "key",
        buckets=8,
    )
    lookup = KeyLookup(
        create_small_df(spark, [(key,) for key in keys], "wanted string"), buckets=32
    )
    actual_keys = {
        row.key for row in lookup.narrow(stored_df, "key", buckets=8).collect()
    }
    assert actual_keys >= set(keys) and (
        len(keys) > 2 or len(actual_keys) < len(rows) / 3
    )


@given(st.lists(st.integers(1, 1000), max_size=300))
def test_compaction_bounds_segment_count_and_write_amplification(batch_sizes):
    segment_sizes, docs_written = [10**9], 0
    for batch_size in batch_sizes:
        merge_start = find_merge_start(segment_sizes, batch_size)
        segment_sizes[merge_start:] = [sum(segment_sizes[merge_start:]) + batch_size]
        docs_written += segment_sizes[-1]
        assert (
            segment_sizes[0] == 10**9
            and len(segment_sizes) <= SEGMENTS_PER_MERGE + sum(batch_sizes).bit_length()
        )
    assert docs_written <= sum(batch_sizes) * sum(batch_sizes).bit_length()


@pytest.mark.overlap
def test_retention_keeps_last_two_versions_readable(spark, tmp_path):
    Store(spark, tmp_path).keep_versions(2)
    current_df = spark.range(3)
    for _ in range(10):
        previous_df, current_df = current_df, Store(spark, tmp_path).write(
            "numbers", current_df.selectExpr("id + 1 AS id")
        )
    assert sorted(path.name for path in (tmp_path / "numbers").iterdir()) == [
        "v000009",
        "v000010",
    ]
    assert [
        df.selectExpr("min(id)").first()[0] for df in (previous_df, current_df)
    ] == [9, 10]
    with pytest.raises(ValueError, match="at least two"):
        Store(spark, tmp_path).keep_versions(1)


def test_versions_from_other_runs_are_expired_but_not_deleted(spark, tmp_path):
    other_run_dir = tmp_path / "settings" / "v000001"
    store = Store(spark, tmp_path)
    other_run_dir.mkdir(parents=True)
    (other_run_dir / MARKER).write_text("{}")
    for value in range(3):
        store.write_object("settings", value)
    assert len(list(store.versions("settings"))) == 4
    store.retire("settings", keep=1)
    assert sorted(path.name for path in other_run_dir.parent.iterdir()) == [
        "v000001",
        "v000004",
    ]
    assert (
        store.expired("settings") == [str(other_run_dir)]
        and len(list(store.versions("settings"))) == 1
    )


@pytest.mark.overlap
def test_key_lookup_filters_rows_when_keys_span_all_buckets(spark, tmp_path):
    df = spark.range(3000).selectExpr("IF(id = 0, NULL, concat('k', id)) AS key")
    stored_df, _ = write_bucketed(Store(spark, tmp_path), "rows", df, "key", buckets=8)
    keys = {None, *(f"k{i}" for i in range(10, 3000, 10))}
    lookup = KeyLookup(
        create_small_df(spark, [(key,) for key in keys], "wanted string"),
        buckets=8,
        sifts=True,
    )
    assert {
        row.key for row in lookup.narrow(stored_df, "key", buckets=8).collect()
    } == keys
