"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.odd_tables import make_edge_case_tables
from tests.statements import STATEMENTS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
)
from tunerank.cli import JOBS
from tunerank.operators.relational import create_small_df
from tunerank.plans.ingest import split_exports_by_entity, parse_exports
from tunerank.sources import files
from tunerank.sources.store import Store
from tunerank.sources.tables import read_table
from tunerank.streaming.batch_table import BatchTable
from tunerank.streaming.feeds import read_feed, process_available_batches
from tunerank.streaming.judgements import stream_judgements, stream_model_refresh

# Maps each streaming job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_export_files": ("export_files", "export_nodes"),
    "stream_track_upserts": ("track_updates", "arrived_updates"),
    "stream_term_statistics": ("track_updates", "live_terms"),
    "stream_new_names": ("track_updates", "new_names"),
    "stream_edge_weights": ("track_updates", "live_edge_weights"),
    "stream_playlist_edges": ("playlist_entries", "live_playlist_edges"),
    "stream_search_requests": ("search_requests", "answers"),
    "stream_daily_search_counts": ("search_requests", "daily_search_counts"),
    "stream_judgements": ("saved_hits", "live_judgements"),
}


class FileFeed:
    """The edge-case tables, with one replaced by a landing directory that serves as a file stream source."""

    def __init__(self, base_dir: Path, name: str):
        self.data_dir = base_dir / "in"
        self.output_dir = base_dir / "out"
        self._name = name
        self._landing = self.data_dir / f"{name}.parquet"
        self._landing.mkdir(parents=True)
        for table_name, rows in make_edge_case_tables().items():
            if table_name != name:
                pq.write_table(
                    make_arrow_table(table_name, rows),
                    self.data_dir / f"{table_name}.parquet",
                )

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._landing.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, rows), self._landing / f"{file_index}.parquet"
        )


@pytest.fixture(scope="module")
def doomed():
    """Yield a mutable list of directories whose next write fails just before its commit marker is created."""
    failing_dirs, create_text = [], files.create_text

    def create_text_or_fail(spark, path, text):
        for directory in [
            directory for directory in failing_dirs if path.startswith(directory)
        ]:
            failing_dirs.remove(directory)
            raise OSError("failure staged by the test")
        create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_text_or_fail)
        yield failing_dirs


def run_with_injected_failure(
    spark, name: str, base_dir: Path, failing_dirs: list[str]
):
    """Run a streaming job over three interleaved input batches, failing the second batch at its last write."""
    source_table, last_output = STREAMS[name]
    feed = FileFeed(base_dir, source_table)
    rows = make_edge_case_tables()[source_table]
    feed.deliver(rows[0::3])
    JOBS[name](spark, feed.data_dir, feed.output_dir)
    feed.deliver(rows[1::3])
    failing_dirs.append(f"{feed.output_dir}/{last_output}/")
    with pytest.raises(StreamingQueryException, match="failure staged"):
        JOBS[name](spark, feed.data_dir, feed.output_dir)
    feed.deliver(rows[2::3])
    return JOBS[name](spark, feed.data_dir, feed.output_dir)


@pytest.mark.overlap
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_failure_recovery(
    spark, odd_dir, tmp_path, doomed, name
):
    assert_same_rows(
        run_with_injected_failure(spark, name, tmp_path, doomed),
        run_duckdb_query(STATEMENTS[name], odd_dir),
    )


@pytest.mark.overlap
def test_export_rows_and_quarantined_files_are_written_exactly_once(
    spark, odd_dir, tmp_path, doomed
):
    run_with_injected_failure(spark, "stream_export_files", tmp_path, doomed)
    exports_df = read_table(spark, odd_dir, "export_files")
    for table_name, expected_df in split_exports_by_entity(
        exports_df, parse_exports(exports_df)
    ).items():
        table = BatchTable(
            Store(spark, tmp_path / "out"), f"export_{table_name}", expected_df.schema
        )
        assert_same_rows(table.read(), expected_df)


@pytest.mark.overlap
def test_hit_updates_evict_and_promote_judgements(spark, tmp_path):
    def make_hit(
        seq: int, word: str, track_id: str, score: float, point: float = 1.0
    ) -> dict:
        return {
            "seq": seq,
            "word": word,
            "_id": track_id,
            "_score": score,
            "_source": {"point": point},
        }

    feed = FileFeed(tmp_path, "saved_hits")
    feed.deliver(
        [make_hit(i, "full", f"t{i}", 20.0 - i) for i in range(11)]
        + [make_hit(11, "emptied", "t0", 1.0)]
    )
    assert stream_judgements(spark, feed.data_dir, feed.output_dir).count() == 11
    feed.deliver(
        [make_hit(12, "full", "t0", 0.5), make_hit(13, "emptied", "t0", 1.0, point=0.0)]
    )
    actual = collect_by_key(
        stream_judgements(spark, feed.data_dir, feed.output_dir),
        "word",
        "_id",
        "hit_pos",
    )
    assert actual == {("full", f"t{i}"): i - 1 for i in range(1, 11)}


@pytest.mark.overlap
def test_batch_table_ignores_replays_and_reads_compacted_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = BatchTable(
        Store(spark, tmp_path),
        "sums",
        schema,
        sum_by_key,
        keys=["key"],
        parts_per_merge=2,
    )
    for batch_id in (0, 1, 1, 2):
        table.add(
            batch_id,
            create_small_df(spark, [("a", 10**batch_id), (f"b{batch_id}", 1)], schema),
        )
    assert collect_by_key(table.read(), "key", "n") == {
        "a": 111,
        "b0": 1,
        "b1": 1,
        "b2": 1,
    }
    assert not any("batches-0-1" in path for path in table.read().inputFiles())
    keys_df = create_small_df(spark, [("a",)], "key string")
    assert [
        collect_by_key(table.read(before, keys_df), "key", "n") for before in (0, 1, 2)
    ] == [{}, {"a": 1}, {"a": 11}]


@pytest.mark.overlap
def test_key_lookup_prunes_unrelated_partitions(spark, tmp_path):
    table = BatchTable(Store(spark, tmp_path), "seen", "id bigint", keys=["id"])
    table.seed(spark.range(20))
    for file in tmp_path.rglob("part-*.parquet"):
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist():
            file.write_text("Damaged on purpose, so that reading this file fails.")
    assert (
        table.add_unseen(0, create_small_df(spark, [(7,)], "id bigint")).collect() == []
    )


@pytest.mark.overlap
def test_micro_batch_uses_rocksdb_state_store_and_deletes_scratch_files(
    spark, odd_dir, tmp_path
):
    scratch_files = []
    requests_df = read_feed(spark, odd_dir, "search_requests").dropDuplicates(
        ["request_id"]
    )
    process_available_batches(
        requests_df,
        Store(spark, tmp_path),
        "requests",
        lambda df, _: scratch_files.extend(df.inputFiles()),
    )
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    assert "RocksDB" in (tmp_path / "checkpoints/requests/offsets/0").read_text()
