"""Streaming jobs over the search request log. Requests are deduplicated by id, and late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators.judgements import attach_point, rank_by_point
from tunerank.operators.lineage import materialize
from tunerank.operators.postings import document_terms
from tunerank.operators.search import SearchBatch, matching_words
from tunerank.plans.indexing import catalogue, get_or_build_index
from tunerank.sources.store import Store
from tunerank.streaming.batch_table import BatchTable
from tunerank.streaming.feeds import read_feed, process_available_batches


def _distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_feed(spark, data_dir, "search_requests")
    return requests_df.dropDuplicates(["request_id"]).withColumnRenamed(
        "keywords", "word"
    )


def stream_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run streamed search requests against the stored index and rank each request's top ten hits by ``point``."""
    store = Store(spark, output_dir)
    index = get_or_build_index(store, data_dir)
    schema = "request_id bigint, _id string, _score double, hit_pos bigint, rank_score bigint"
    results_table = BatchTable(store, "answers", schema, parts_per_merge=None)

    def run_searches(batch_df: DataFrame, batch_id: int) -> None:
        search_batch = SearchBatch(
            batch_df.select("word", "artist").distinct(),
            index.text,
            owners=index.documents,
        )
        queries_df = search_batch.queries
        hits_df = search_batch.hits_per_search()
        ranked_df = rank_by_point(
            attach_point(hits_df, index.find(hits_df.select("_id"))), by=["search"]
        ).drop("point")
        join_condition = (batch_df["word"] == queries_df["word"]) & batch_df[
            "artist"
        ].eqNullSafe(queries_df["artist"])
        results_table.add(
            batch_id,
            batch_df.join(queries_df, join_condition).join(
                materialize(ranked_df), "search"
            ),
        )

    process_available_batches(
        _distinct_requests(spark, data_dir).select("request_id", "word", "artist"),
        store,
        "answers",
        run_searches,
    )
    return results_table.read()


def stream_daily_search_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of search requests, distinct queries and requests that match no track."""
    store = Store(spark, output_dir)
    count_columns = "request_count", "word_count", "unmatched_count"

    def sum_daily_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("request_day").agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )

    terms_df = materialize(
        document_terms(catalogue(spark, data_dir, output_dir)).distinct()
    )
    schema = "request_day date, request_count bigint, word_count bigint, unmatched_count bigint"
    daily_counts_table = BatchTable(
        store, "daily_search_counts", schema, sum_daily_counts
    )
    daily_queries_table = BatchTable(
        store, "daily_words", "request_day date, word string", keys=["request_day"]
    )

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        queries_df = materialize(
            batch_df.groupBy("request_day", "word").agg(
                F.count("*").alias("request_count")
            )
        )
        new_queries_df = daily_queries_table.add_unseen(
            batch_id, queries_df.select("request_day", "word").dropna()
        )
        matched_df = matching_words(queries_df.select("word").distinct(), terms_df)
        flagged_df = queries_df.join(
            new_queries_df.selectExpr("*", "true AS is_new"),
            ["request_day", "word"],
            "left",
        ).join(matched_df.selectExpr("word", "true AS is_matched"), "word", "left")
        count_exprs = (
            "IF(is_new, 1, 0) AS word_count",
            "IF(is_matched, 0, request_count) AS unmatched_count",
        )
        daily_counts_table.add(
            batch_id, sum_daily_counts(flagged_df.selectExpr("*", *count_exprs))
        )

    requests_df = _distinct_requests(spark, data_dir).selectExpr(
        "date(requested_at) AS request_day", "word"
    )
    process_available_batches(
        requests_df, store, "daily_search_counts", update_daily_counts
    )
    return daily_counts_table.read()


JOBS = (stream_search_requests, stream_daily_search_counts)
