"""Streaming jobs that incrementally update the catalogue and its index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunerank.operators.documents import (
    UPDATE_ORDER,
    with_null_update_metadata,
    latest_updates,
    track_attributes,
)
from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.operators.postings import add_up_terms, build_postings, term_counts
from tunerank.operators.relational import latest_per_group
from tunerank.operators.search import distinct_names
from tunerank.plans.indexing import load_current_ranks, get_or_build_index
from tunerank.plans.ingest import split_exports_by_entity, parse_exports
from tunerank.schemas import ATTRIBUTES, DOCUMENT, TABLES, TEXT_FIELDS
from tunerank.sources.provenance import Provenance
from tunerank.sources.store import Store
from tunerank.sources.tables import read_edge_lists, read_table
from tunerank.streaming.batch_table import BatchTable
from tunerank.streaming.feeds import read_feed, process_available_batches


def _latest_per_track(rows: DataFrame) -> DataFrame:
    return latest_per_group(rows, ["id"], UPDATE_ORDER)


def _track_table(store: Store, name: str, columns: tuple[str, ...]) -> BatchTable:
    """Return a table of document columns that keeps the latest update per track, regardless of arrival order."""
    fields = [DOCUMENT[column] for column in columns] + [
        TABLES["track_updates"][column] for column in UPDATE_ORDER
    ]
    return BatchTable(store, name, StructType(fields), _latest_per_track, keys=["id"])


def stream_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest JSON edge-list files into entity tables, a quarantine table and a per-node summary."""
    store = Store(spark, output_dir)

    def aggregate_node_stats(rows: DataFrame) -> DataFrame:
        count_exprs = F.sum("row_count").alias("row_count"), F.sum("file_count").alias(
            "file_count"
        )
        return rows.groupBy("entity", "id").agg(
            *count_exprs, F.max("newest").alias("newest")
        )

    schema = """entity string, id string, row_count bigint, file_count bigint,
                 newest struct<file_id: bigint, item_pos: bigint, name: string>"""
    nodes_table = BatchTable(store, "export_nodes", schema, aggregate_node_stats)

    def ingest_batch(exports_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_exports(exports_df)
        for name, df in split_exports_by_entity(exports_df, parsed_df).items():
            BatchTable(store, f"export_{name}", df.schema, parts_per_merge=None).add(
                batch_id, df
            )
        file_stats_df = (
            parsed_df.filter("id IS NOT NULL")
            .groupBy("entity", "id", "file_id")
            .agg(
                F.count("*").alias("row_count"),
                F.max(F.struct("file_id", "item_pos", "name")).alias("newest"),
            )
        )
        nodes_table.add(
            batch_id,
            aggregate_node_stats(file_stats_df.withColumn("file_count", F.lit(1))),
        )

    process_available_batches(
        read_feed(spark, data_dir, "export_files"), store, "export_files", ingest_batch
    )
    return nodes_table.read().select(
        "entity", "id", "row_count", "file_count", "newest.name"
    )


def stream_track_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert track updates into the stored index, including its documents, key codes and postings.

    Each batch only stages the latest update per track. Once the backlog is processed, the staged updates are merged
    into the index as a single segment.
    """
    store = Store(spark, output_dir)
    staging_table = _track_table(store, "arrived_updates", ("id", *ATTRIBUTES))
    updates_df = read_feed(spark, data_dir, "track_updates")
    process_available_batches(
        updates_df,
        store,
        "track_upserts",
        lambda batch_df, batch_id: staging_table.add(
            batch_id, latest_updates(batch_df)
        ),
    )

    # The index records how many batches it has merged. A rebuild drops both the count and the updates, so all staged
    # batches are then reapplied.
    index = get_or_build_index(store, data_dir)
    staged_batches = staging_table.batch_count()
    if (merged_batches := index.notes.get("merged_batches", 0)) < staged_batches:
        with scratch_scope(spark):
            accepted_updates = index.accept(
                materialize(staging_table.read(since=merged_batches))
            )
            index = index.merge(
                accepted_updates,
                load_current_ranks(Provenance(store, data_dir)),
                merged_batches=staged_batches,
            )
    return index.updated_documents.select("id", *ATTRIBUTES, "point", "update_id")


def stream_term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the index's term statistics as tracks are added and renamed."""
    store = Store(spark, output_dir)
    texts_table = _track_table(store, "live_texts", ("id", *TEXT_FIELDS))
    terms_table = BatchTable(
        store,
        "live_terms",
        "field string, term string, df bigint, total_tf bigint",
        add_up_terms,
    )
    if not terms_table.is_seeded():
        seed_df = texts_table.seed(
            with_null_update_metadata(
                track_attributes(read_table(spark, data_dir, "tracks"))
            )
        )
        terms_table.seed(add_up_terms(term_counts(build_postings(seed_df))))

    def apply_term_deltas(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = texts_table.add(batch_id, latest_updates(batch_df))
        old_df = materialize(
            texts_table.read(before=batch_id, matching=updates_df.select("id"))
        )
        new_df = _latest_per_track(old_df.unionByName(updates_df))
        terms_table.add(
            batch_id,
            add_up_terms(
                term_counts(build_postings(new_df)).union(
                    term_counts(build_postings(old_df), -1)
                )
            ),
        )

    process_available_batches(
        read_feed(spark, data_dir, "track_updates"),
        store,
        "term_statistics",
        apply_term_deltas,
    )
    return terms_table.read()


def stream_new_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect track names in the update feed that have never been judged, so they can be queued as new queries."""
    store = Store(spark, output_dir)

    def aggregate_name_stats(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(
            F.min("first").alias("first"), F.sum("track_count").alias("track_count")
        )

    schema = "word string, first struct<changed_at: timestamp_ntz, update_id: bigint>, track_count bigint"
    names_table = BatchTable(store, "new_names", schema, aggregate_name_stats)
    name_tracks_table = BatchTable(
        store, "new_name_tracks", "word string, id string", keys=["word", "id"]
    )
    vocabulary_df = materialize(distinct_names(read_edge_lists(spark, data_dir)))

    def detect_new_names(batch_df: DataFrame, batch_id: int) -> None:
        first_update = F.min(F.struct(*UPDATE_ORDER)).alias("first")
        names_df = materialize(
            batch_df.filter("name IS NOT NULL")
            .groupBy(F.col("name").alias("word"), "id")
            .agg(first_update)
        )
        new_names_df = materialize(names_df.join(vocabulary_df, "word", "left_anti"))
        new_pairs_df = name_tracks_table.add_unseen(
            batch_id, new_names_df.select("word", "id").dropna()
        )
        deltas_df = new_names_df.join(
            new_pairs_df.selectExpr("*", "1L AS track_count"), ["word", "id"], "left"
        )
        names_table.add(
            batch_id, aggregate_name_stats(deltas_df.fillna({"track_count": 0}))
        )

    process_available_batches(
        read_feed(spark, data_dir, "track_updates").select("id", "name", *UPDATE_ORDER),
        store,
        "new_names",
        detect_new_names,
    )
    return names_table.read().selectExpr(
        "word", "first.update_id AS first_update_id", "track_count"
    )


JOBS = (
    stream_export_files,
    stream_track_upserts,
    stream_term_statistics,
    stream_new_names,
)
