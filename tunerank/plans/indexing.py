"""Jobs that build, update and inspect the track index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.functions.numbers import finite_or_null, is_finite
from tunerank.operators.documents import (
    dedup_saved_ranks,
    dedup_documents,
    with_version_metadata,
    document_changes,
    encode_ids,
    build_key_dictionary,
    latest_updates,
    track_attributes,
    with_point,
)
from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.operators.postings import TextIndex, posting_changes
from tunerank.operators.relational import create_small_df, top_k
from tunerank.operators.track_index import INDEX, UpdateBatch, TrackIndex
from tunerank.plans.ranks import compute_ranks, saved_ranks, read_stored_ranks
from tunerank.schemas import (
    ATTRIBUTES,
    CODE_COLUMNS,
    ENTITIES,
    KEY_COLUMNS,
    RANK_COLUMNS,
)
from tunerank.sources.provenance import INPUT, Provenance, store_for
from tunerank.sources.store import Sources, Store
from tunerank.sources.tables import read_entities, read_table, union_edge_lists

# Output name for the text-only index of ``tracks``, which has no documents, encoded IDs or ranks.
TEXT_INDEX = "text_index"

_TRACKS = INPUT + "tracks"
_SAVED_RANKS = INPUT + "saved_ranks"


def find_index(spark: SparkSession, output_dir: str | None) -> TrackIndex | None:
    """Open the index in ``output_dir``, or return None if there is none. All update and search jobs use this index."""
    store = Store(spark, output_dir)
    return TrackIndex.open(store) if store.has(INDEX) else None


def catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load track attributes from the stored index, falling back to ``tracks``. Use when ``point`` is not needed."""
    if index := find_index(spark, output_dir):
        return index.documents.select("id", *ATTRIBUTES)
    return materialize(track_attributes(read_table(spark, data_dir, "tracks")))


def scored_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue with ranks and ``point`` from the stored index, falling back to the saved ranks."""
    if index := find_index(spark, output_dir):
        return index.documents.drop(*CODE_COLUMNS)
    attributes = track_attributes(read_table(spark, data_dir, "tracks"))
    return materialize(with_point(attributes, saved_ranks(spark, data_dir)))


def _rank_sources(provenance: Provenance) -> Sources:
    stored_sources = provenance.sources(*(f"ranks_{entity}" for entity in ENTITIES))
    return (
        stored_sources
        if len(stored_sources) == len(ENTITIES)
        else provenance.sources(_SAVED_RANKS)
    )


def load_current_ranks(provenance: Provenance) -> DataFrame:
    """Load the store's ranks if all entities have them, falling back to ``saved_ranks``, then an empty DataFrame."""
    if not (sources := _rank_sources(provenance)):
        return create_small_df(
            provenance.spark, [], "entity string, id string, page_rank double"
        )
    if _SAVED_RANKS in sources:
        return dedup_saved_ranks(
            read_table(provenance.spark, provenance.data_dir, "saved_ranks")
        )
    return read_stored_ranks(provenance.store)


def rebuild_index(
    provenance: Provenance, tracks: DataFrame | None = None
) -> TrackIndex:
    """Rebuild the index from the track edge list and current ranks. Pass ``tracks`` if it is already loaded."""
    sources = provenance.sources(_TRACKS) | _rank_sources(provenance)
    with scratch_scope(provenance.spark):
        tracks = (
            read_table(provenance.spark, provenance.data_dir, "tracks")
            if tracks is None
            else tracks
        )
        return TrackIndex.build(
            provenance.store, tracks, load_current_ranks(provenance), sources
        )


def rescore_index(provenance: Provenance, index: TrackIndex) -> TrackIndex:
    """Rescore all documents with the current ranks, preserving encoded IDs and merged updates."""
    track_sources = {
        name: fingerprint
        for name, fingerprint in (index.version.sources or {}).items()
        if name == _TRACKS
    }
    return index.rescore(
        load_current_ranks(provenance), track_sources | _rank_sources(provenance)
    )


def get_or_build_index(store: Store, data_dir: str) -> TrackIndex:
    """Return the stored index without checking for staleness, or build it if it is missing."""
    return find_index(store.spark, store.root) or rebuild_index(
        Provenance(store, data_dir)
    )


def index_is_current(provenance: Provenance) -> bool:
    return provenance.is_current(
        INDEX, provenance.sources(_TRACKS) | _rank_sources(provenance)
    )


def ensure_current_index(provenance: Provenance) -> TrackIndex:
    """Return the stored index, refreshing it if the tracks or ranks have changed. Merged updates are preserved."""
    existing_index = find_index(provenance.spark, provenance.store.root)
    if index_is_current(provenance):
        return existing_index
    if not (existing_index and existing_index.generation):
        return rebuild_index(provenance)
    if existing_index.version.was_built_from(provenance.sources(_TRACKS)):
        return rescore_index(provenance, existing_index)
    sources = provenance.sources(_TRACKS) | _rank_sources(provenance)
    with scratch_scope(provenance.spark):
        tracks = read_table(provenance.spark, provenance.data_dir, "tracks")
        return existing_index.rebase(tracks, load_current_ranks(provenance), sources)


def read_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each track in the update feed."""
    return materialize(latest_updates(read_table(spark, data_dir, "track_updates")))


def merge_feed(store: Store, data_dir: str) -> tuple[TrackIndex, UpdateBatch]:
    """Merge the update feed into the index, building it if missing. Return the index and the accepted batch."""
    index = get_or_build_index(store, data_dir)
    batch = index.accept(read_latest_updates(store.spark, data_dir))
    return index.merge(batch, load_current_ranks(Provenance(store, data_dir))), batch


def build_track_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the track edge list as one deduplicated document per track, scored with the stored or saved ranks."""
    return rebuild_index(Provenance(Store(spark, output_dir), data_dir)).documents


def index_with_fresh_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ranks from the three edge lists and build a scored index. Use when there are no saved ranks."""
    provenance = Provenance(Store(spark, output_dir), data_dir)
    tables = read_entities(spark, data_dir)
    compute_ranks(provenance, ENTITIES, rows=union_edge_lists(tables))
    return rebuild_index(provenance, tables["tracks"]).documents.select(
        *KEY_COLUMNS, *RANK_COLUMNS, "point"
    )


def upsert_track_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the index, building it if missing, and return each track with its merge action."""
    index, batch = merge_feed(Store(spark, output_dir), data_dir)
    actions = batch.rows.selectExpr(
        "id", "IF(old IS NULL, 'inserted', 'replaced') AS action"
    )
    return index.documents.join(actions, "id", "left").fillna({"action": "kept"})


def index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the documents the update feed adds or changes, with the changed fields and old and new ``point``."""
    updates = read_latest_updates(spark, data_dir)
    ranks = saved_ranks(spark, data_dir)
    affected_tracks = track_attributes(read_table(spark, data_dir, "tracks")).join(
        updates.select("id"), "id"
    )
    return document_changes(
        with_point(affected_tracks, ranks), with_point(updates, ranks)
    )


def track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct versions of each track to identify tracks with conflicting rows."""
    return with_version_metadata(dedup_documents(read_table(spark, data_dir, "tracks")))


def id_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the distinct track, artist and album keys to contiguous zero-based codes and write the dictionary."""
    store = store_for(spark, data_dir, output_dir, "tracks")
    return store.write(
        "dictionary", build_key_dictionary(read_table(spark, data_dir, "tracks"))
    )


def encode_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the track, artist and album IDs of each track edge row with a non-null ``id``."""
    tracks = read_table(spark, data_dir, "tracks").filter("id IS NOT NULL")
    return encode_ids(tracks, build_key_dictionary(tracks)).select(
        "seq", "id", *CODE_COLUMNS
    )


def rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents lack a saved rank and how much omitting that factor inflates ``point``."""
    flag_names = "has_track_rank", "has_artist_rank", "has_album_rank"
    flags = (
        F.expr(f"coalesce({rank}, 0D) <> 0 AS {name}")
        for rank, name in zip(RANK_COLUMNS, flag_names)
    )
    point = finite_or_null("point")
    aggs = (
        F.count("*").alias("document_count"),
        F.avg(point).alias("mean_point"),
        F.max(point).alias("max_point"),
    )
    return scored_catalogue(spark, data_dir).groupBy(*flags).agg(*aggs)


def top_tracks_per_artist(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each artist's top ``k`` tracks by ``point``."""
    tracks = (
        scored_catalogue(spark, data_dir)
        .filter("artists IS NOT NULL")
        .filter(is_finite("point"))
    )
    counts = tracks.groupBy("artists").agg(F.count("*").alias("track_count"))
    top_tracks = top_k(tracks, ["artists"], [F.desc("point"), "id"], k, "track_pos")
    return top_tracks.join(counts, "artists").select(
        "artists", "track_pos", "id", "name", "point", "track_count"
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of ``point`` and the three ranks, for thresholds and drift checks."""
    values = scored_catalogue(spark, data_dir).unpivot(
        [], ["point", *RANK_COLUMNS], "measure", "value"
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    percentiles_agg = F.expr(
        f"percentile_approx(value, array({probabilities})) AS estimates"
    )
    estimates = (
        values.filter(is_finite("value")).groupBy("measure").agg(percentiles_agg)
    )
    exploded = estimates.selectExpr(
        "measure", "posexplode(estimates) AS (place, estimate)"
    )
    return exploded.selectExpr("measure", "place + 1 AS percentile", "estimate")


def _write_text_index(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TextIndex:
    with scratch_scope(spark), store_for(
        spark, data_dir, output_dir, "tracks"
    ).new_parts(TEXT_INDEX) as parts:
        return TextIndex.build(
            track_attributes(read_table(spark, data_dir, "tracks")), parts.write
        )


def index_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the text index of the tracks and return its postings with term frequencies and field lengths.

    Overwrites the ``text_index`` output. A full index in the same directory and its merged updates are unaffected.
    """
    return _write_text_index(spark, data_dir, output_dir).postings


def term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the text index as in ``index_postings`` and return its term and field length statistics."""
    statistics = _write_text_index(spark, data_dir, output_dir).statistics()
    return statistics.select(
        "field", "term", "df", "total_tf", "n_docs", "avgdl", "idf"
    )


def refresh_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update feed into the stored index and return the changed postings."""
    _, batch = merge_feed(Store(spark, output_dir), data_dir)
    return posting_changes(batch.replaced(), batch.rows)


JOBS = (
    build_track_index,
    index_with_fresh_ranks,
    upsert_track_index,
    index_changes,
    track_versions,
    id_dictionary,
    encode_track_rows,
    rank_coverage,
    top_tracks_per_artist,
    approx_score_percentiles,
    index_postings,
    term_statistics,
    refresh_postings,
)
