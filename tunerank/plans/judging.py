"""Jobs that build, grade and audit judgement lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.functions.numbers import is_finite
from tunerank.learning.features import build_training_matrix
from tunerank.operators.grading import cluster_points, with_grades
from tunerank.operators.judgements import (
    JUDGEMENT_COLUMNS,
    top_k_hits,
    build_judgements,
    flatten_source,
    judge,
    judge_searches,
    prune_source_fields,
    newest_hits,
    assign_query_ids,
    with_text_position,
)
from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.operators.relational import position_in_group, union_all
from tunerank.operators.search import SearchBatch, distinct_names
from tunerank.operators.track_index import INDEX, TrackIndex
from tunerank.plans.indexing import catalogue, ensure_current_index, index_is_current
from tunerank.plans.searches import text_index
from tunerank.schemas import (
    CODE_COLUMNS,
    DOCUMENT_FIELDS,
    ENTITIES,
    JUDGEMENT,
    TEXT_FIELDS,
)
from tunerank.sources.json_dumps import scan_json_dump, write_json_array
from tunerank.sources.provenance import INPUT, Provenance, file_fingerprint
from tunerank.sources.store import Sources, Store
from tunerank.sources.tables import (
    read_edge_lists,
    read_judgement_file,
    read_table,
    table_path,
)


def _read_top_saved_hits(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return top_k_hits(
        newest_hits(
            prune_source_fields(read_table(spark, data_dir, "saved_hits"), fields)
        )
    )


def saved_judgements(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Build judgements from the saved hits, keeping ``fields`` in ``_source``. Query IDs are not assigned."""
    return judge(_read_top_saved_hits(spark, data_dir, *fields))


def judgement_sources(provenance: Provenance) -> Sources:
    return provenance.sources(INDEX, *(INPUT + entity for entity in ENTITIES))


def write_judgements(
    provenance: Provenance, index: TrackIndex, edge_rows: DataFrame, *updates: DataFrame
) -> DataFrame:
    """Search the current index for every name in the edge lists and ``updates``, and write the judgement list."""
    sources = judgement_sources(provenance) | provenance.sources(
        delivered_names=bool(updates and index.generation)
    )
    with scratch_scope(provenance.spark):
        queries = distinct_names(
            union_all(df.select("name") for df in (edge_rows, *updates))
        )
        judgements = build_judgements(queries, index)
        return provenance.store.write_json(
            "judgements", judgements, sources=sources, numbering=index.numbering
        )


def import_judgement_file(store: Store, path: str) -> None:
    """Import an external JSON array or JSON Lines file as the stored judgement list. Malformed files are rejected."""
    fingerprint = file_fingerprint(store.spark, path)
    derived_cols = {
        "hit_pos": position_in_group(["word"], [F.desc("_score"), "_id"]),
        "point": F.col("_source.point"),
    }
    with scratch_scope(store.spark):
        judgements = (
            scan_json_dump(store.spark, path, JUDGEMENT)
            .drop("seq")
            .withColumns(derived_cols)
        )
        store.write_json("judgements", judgements, origin={path: fingerprint})


def build_judgement_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the stored index for each known name, rank its top 10 hits by ``point``, and write the list as JSON.

    The index is built or refreshed first if it is missing or older than the tracks or ranks.
    """
    provenance = Provenance(Store(spark, output_dir), data_dir)
    with scratch_scope(spark):
        judgements = write_judgements(
            provenance,
            ensure_current_index(provenance),
            read_edge_lists(spark, data_dir),
        )
    return judgements.select(*JUDGEMENT_COLUMNS)


def export_judgement_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the judgement list for external tools as one JSON array sorted by query and rank, and read it back.

    The list is rebuilt first if it is missing or stale, then written to ``judgements.json`` in the ``judgement_file``
    output. Each object holds the hit's full document in ``_source``, including null fields.
    """
    store = Store(spark, output_dir)
    provenance = Provenance(store, data_dir)
    version = store.current("judgements")
    if not (
        version
        and index_is_current(provenance)
        and version.was_built_from(judgement_sources(provenance))
    ):
        build_judgement_list(spark, data_dir, store.root)
    with store.new_version(
        "judgement_file", provenance.sources("judgements")
    ) as folder:
        write_json_array(
            store.read("judgements"),
            table_path(folder, "judgements", "json"),
            ["query", "rank_score"],
        )
    columns = (
        "seq AS file_pos",
        "word",
        "query",
        "_id",
        "_score",
        "rank_score",
        "_source.*",
    )
    return read_judgement_file(spark, folder).selectExpr(*columns)


def graded_judgement_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search for every known name and write graded judgements with their features, ready for training."""
    provenance = Provenance(Store(spark, output_dir), data_dir)
    columns = "word", "_id", "query", "grade", "_score", "point", *CODE_COLUMNS
    with scratch_scope(spark):
        index = ensure_current_index(provenance)
        sources = judgement_sources(provenance)
        judged, query_ids = judge_searches(
            distinct_names(read_edge_lists(spark, data_dir)), index, CODE_COLUMNS
        )
        judged = (
            judged.withColumn("_source", F.struct(*CODE_COLUMNS))
            .drop("rank_score", *CODE_COLUMNS)
            .repartition("search")
        )
        graded = with_grades(
            build_training_matrix(judged.filter(is_finite("point"))), "search"
        ).join(query_ids, "search")
        return provenance.store.write(
            "graded_judgements", graded.select(*columns), sources=sources
        )


def judge_saved_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert saved hits to judgements: assign query IDs, drop hits with zero ``point``, and rank by ``point``."""
    return judge(assign_query_ids(_read_top_saved_hits(spark, data_dir))).select(
        *JUDGEMENT_COLUMNS
    )


def judgements_load_or_compute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Load the JSON judgement list with its documents, recomputing from saved hits if missing, stale or forced."""

    def compute() -> DataFrame:
        hits = assign_query_ids(_read_top_saved_hits(spark, data_dir, *DOCUMENT_FIELDS))
        return judge(hits).select(*JUDGEMENT_COLUMNS, "_source")

    provenance = Provenance(Store(spark, output_dir), data_dir)
    judgements = provenance.load_or_compute(
        "judgements", compute, [INPUT + "saved_hits"], "json", force
    )
    return judgements.select(
        "word", "_id", "query", "_score", "rank_score", "_source.*"
    )


def flatten_hit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the keys, encoded IDs and ``point`` from each saved hit's ``_source`` struct, preserving all rows."""
    return flatten_source(read_table(spark, data_dir, "saved_hits"))


def cluster_hit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each saved query's hits into four groups by ``point``, as the basis for relevance grades."""
    clustered = cluster_points(
        saved_judgements(spark, data_dir).select("word", "_id", "hit_pos", "point")
    )
    return clustered.filter("segment IS NOT NULL").select(
        "word", "_id", "point", "segment"
    )


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved query's ``point`` clusters to show its grade boundaries."""
    aggs = (
        F.avg("point").alias("mean_point"),
        F.min("point").alias("min_point"),
        F.max("point").alias("max_point"),
    )
    return (
        cluster_hit_points(spark, data_dir)
        .groupBy("word", "segment")
        .agg(F.count("*").alias("hit_count"), *aggs)
    )


def grade_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each saved judgement a relevance grade from 1 to 4 and a graded rank score."""
    judgements = saved_judgements(spark, data_dir).drop("_source", "rank_score")
    return with_grades(judgements).select("word", "_id", "grade", "graded_rank_score")


def judgement_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the saved queries against the current index and measure the overlap between old and new hits."""

    def collect_ranked_ids(hits: DataFrame, alias: str) -> DataFrame:
        return hits.groupBy("word").agg(
            F.expr(f"sort_array(collect_list(struct(hit_pos, _id)))._id AS {alias}")
        )

    old = materialize(collect_ranked_ids(saved_judgements(spark, data_dir), "old"))
    new = collect_ranked_ids(
        SearchBatch(
            old.select("word"), text_index(spark, data_dir, output_dir)
        ).top_k_hits(),
        "new",
    )
    joined = old.join(new, "word", "left").withColumn(
        "new", F.expr("coalesce(new, array())")
    )
    return joined.selectExpr(
        "word",
        "bigint(size(old)) AS old_count",
        "bigint(size(new)) AS new_count",
        "bigint(size(array_intersect(old, new))) AS shared_count",
        "size(array_intersect(old, new)) / size(array_union(old, new)) AS overlap",
        "get(old, 0) <=> get(new, 0) AS same_top",
    )


def stale_judgements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find saved judgements whose track was deleted, renamed or moved to another artist or album, before training."""
    parent_keys = "artists", "albums"

    def any_changed_sql(fields: tuple[str, ...]) -> str:
        return " OR ".join(f"NOT {field} <=> _source.{field}" for field in fields)

    reason = f"""CASE WHEN id IS NULL THEN 'gone'
                      WHEN {any_changed_sql(parent_keys)} THEN 'moved'
                      WHEN {any_changed_sql(TEXT_FIELDS)} THEN 'renamed' END AS reason"""
    judgements = saved_judgements(spark, data_dir, *parent_keys, *TEXT_FIELDS)
    joined = judgements.join(
        catalogue(spark, data_dir, output_dir), F.expr("_id = id"), "left"
    )
    return joined.selectExpr("word", "_id", reason).filter("reason IS NOT NULL")


def artist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which artists gain or lose top-1 positions when hits are ranked by ``point`` instead of text score."""
    judgements = with_text_position(
        flatten_source(saved_judgements(spark, data_dir, "artists"), ["artists"]),
        "text_pos",
    )
    exposure = (
        judgements.filter("artists IS NOT NULL")
        .groupBy("artists")
        .agg(
            F.count("*").alias("judgement_count"),
            F.count_distinct("word").alias("word_count"),
            F.expr("count_if(text_pos = 0) AS text_first_count"),
            F.expr("count_if(rank_score = 0) AS point_first_count"),
        )
    )
    return exposure.selectExpr(
        "*", "point_first_count - text_first_count AS first_gain"
    )


JOBS = (
    build_judgement_list,
    export_judgement_file,
    graded_judgement_list,
    judge_saved_hits,
    judgements_load_or_compute,
    flatten_hit_sources,
    cluster_hit_points,
    segment_means,
    grade_relevance,
    judgement_changes,
    stale_judgements,
    artist_exposure,
)
