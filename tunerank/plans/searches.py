"""Jobs that run and analyse search queries.

If ``output_dir`` contains an index, the jobs search it without reading ``tracks``. Otherwise they build a temporary
index from ``tracks``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.functions.text import tokens
from tunerank.operators.documents import track_attributes
from tunerank.operators.judgements import attach_point, judge
from tunerank.operators.lineage import materialize
from tunerank.operators.postings import TextIndex
from tunerank.operators.relational import dense_ids, global_top_k
from tunerank.operators.search import (
    FIELD_SCORES,
    SearchBatch,
    distinct_names,
    estimate_match_counts,
    field_value_score,
)
from tunerank.operators.track_index import TrackIndex
from tunerank.plans.indexing import (
    TEXT_INDEX,
    catalogue,
    find_index,
    scored_catalogue,
    upsert_track_index,
)
from tunerank.schemas import ENTITIES, TEXT_FIELDS
from tunerank.sources.provenance import Provenance
from tunerank.sources.store import Store
from tunerank.sources.tables import read_edge_lists, read_table


def text_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    documents: DataFrame | None = None,
) -> TextIndex:
    """Load the stored postings and statistics, or else build a temporary index from ``documents`` or ``tracks``."""
    if index := find_index(spark, output_dir):
        return index.text
    if documents is None and Provenance(
        store := Store(spark, output_dir), data_dir
    ).is_current(TEXT_INDEX):
        return TextIndex.load(store.parts(TEXT_INDEX).read)
    return TextIndex.build(
        track_attributes(read_table(spark, data_dir, "tracks"))
        if documents is None
        else documents
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests")
    return requests.filter("keywords IS NOT NULL").withColumnRenamed("keywords", "word")


def read_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct query strings from the search log, without normalising them."""
    return _read_requests(spark, data_dir).select("word").distinct()


def search_top_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten hits per logged query, using best-field BM25 over track, artist and album name."""
    return SearchBatch(
        read_distinct_queries(spark, data_dir), text_index(spark, data_dir, output_dir)
    ).top_k_hits()


def serve_requests(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Run the logged queries against a stored index and return the hits with their name fields and point score."""
    index = TrackIndex.open(Store(spark, index_dir))
    hits = SearchBatch(read_distinct_queries(spark, data_dir), index.text).top_k_hits()
    return hits.join(index.find(hits.select("_id")), F.expr("_id = id")).select(
        *hits.columns, *TEXT_FIELDS, "point"
    )


def search_stored_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored index, then run the logged queries using only that index."""
    index_dir = Store(spark, output_dir).root
    upsert_track_index(spark, data_dir, index_dir)
    return serve_requests(spark, data_dir, index_dir)


def hit_field_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the per-field scores and the highest-scoring field for every hit of the logged queries."""
    hits = SearchBatch(
        read_distinct_queries(spark, data_dir), text_index(spark, data_dir, output_dir)
    ).explained_hits()
    return hits.select("word", "_id", *FIELD_SCORES.values(), "best_field")


def search_match_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all matching tracks per logged query, to find zero-result and overly broad queries."""
    queries = (
        _read_requests(spark, data_dir)
        .groupBy("word")
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    return SearchBatch(queries, text_index(spark, data_dir, output_dir)).totals()


def artist_filtered_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the logged queries that have an artist filter."""
    documents = catalogue(spark, data_dir, output_dir)
    queries = (
        _read_requests(spark, data_dir)
        .filter("artist IS NOT NULL")
        .select("word", "artist")
        .distinct()
    )
    return SearchBatch(
        queries, text_index(spark, data_dir, output_dir, documents), owners=documents
    ).top_k_hits()


def field_value_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field: str = "point",
) -> DataFrame:
    """Return the top ten matching tracks per logged query, ranked by ``field`` instead of the text score."""
    return field_value_score(
        read_distinct_queries(spark, data_dir),
        scored_catalogue(spark, data_dir, output_dir),
        field,
    )


def top_search_words(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the most frequent queries after normalising case, punctuation and whitespace."""
    raw_queries = (
        _read_requests(spark, data_dir)
        .groupBy("word")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    aggs = F.sum("requests").alias("request_count"), F.count("*").alias(
        "spelling_count"
    )
    queries = (
        raw_queries.groupBy(F.array_join(tokens("word"), " ").alias("word"))
        .agg(*aggs)
        .filter("word <> ''")
    )
    top_queries = global_top_k(
        queries, [F.desc("request_count"), "word"], limit, "word_pos"
    )
    return top_queries.select("word", "word_pos", "request_count", "spelling_count")


def query_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted list of queries to judge from all distinct track, artist and album names."""
    names = (
        read_edge_lists(spark, data_dir)
        .filter("name IS NOT NULL")
        .withColumnRenamed("name", "word")
    )
    queries = names.groupBy("word").agg(
        *(F.expr(f"bool_or(entity = '{entity}') AS in_{entity}") for entity in ENTITIES)
    )
    return dense_ids(queries, ["word"], "word_pos").select(
        "word", "word_pos", *(f"in_{entity}" for entity in ENTITIES)
    )


def approx_name_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    error: float = 0.05,
) -> DataFrame:
    """Run an approximate top-k search for every known name.

    Stops early on common terms once the fraction of hits that could fall outside the exact top k is at most ``error``.
    """
    batch = SearchBatch(
        distinct_names(read_edge_lists(spark, data_dir)),
        text_index(spark, data_dir, output_dir),
    )
    return batch.top_k_hits(error=error)


def approx_match_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many tracks each known name matches, to size the judgement run and detect overly common names."""
    documents = catalogue(spark, data_dir, output_dir)
    return estimate_match_counts(
        distinct_names(read_edge_lists(spark, data_dir)), documents
    )


def track_findability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether searching for each track's name retrieves it, and report its position by text and point score."""
    documents = scored_catalogue(spark, data_dir, output_dir)
    hits = SearchBatch(
        distinct_names(documents), text_index(spark, data_dir, output_dir, documents)
    ).top_k_hits()
    track_names = documents.selectExpr("id AS _id", "name")
    flagged_hits = hits.join(track_names, "_id").selectExpr(
        "word", "_id", "hit_pos", "word <=> name AS is_own"
    )
    flagged_hits = materialize(
        attach_point(flagged_hits, documents).withColumn(
            "_id", F.expr("IF(is_own, _id, NULL)")
        )
    )
    text_positions = flagged_hits.filter("is_own").select("_id", "hit_pos")
    point_positions = judge(flagged_hits).filter("is_own").select("_id", "rank_score")
    track_positions = track_names.join(text_positions, "_id", "left").join(
        point_positions, "_id", "left"
    )
    status = (
        F.when(F.isnotnull("hit_pos"), "found")
        .when(F.size(tokens("name")) == 0, "no_tokens")
        .otherwise("crowded_out")
    )
    return track_positions.select(
        F.col("_id").alias("id"), status.alias("status"), "hit_pos", "rank_score"
    )


JOBS = (
    search_top_hits,
    search_stored_index,
    hit_field_scores,
    search_match_totals,
    artist_filtered_search,
    field_value_search,
    top_search_words,
    query_vocabulary,
    approx_name_search,
    approx_match_counts,
    track_findability,
)
