"""Streaming jobs that update judgements and the ranking model from incoming search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.learning import registry
from tunerank.learning.boosting import train_model
from tunerank.learning.evaluation import mean_squared_error
from tunerank.learning.features import FeatureSet, build_training_matrix
from tunerank.learning.model import RankingModel
from tunerank.operators.judgements import (
    top_k_hits,
    judge,
    prune_source_fields,
    newest_hits,
)
from tunerank.operators.lineage import materialize_measured, scratch_scope
from tunerank.operators.sampling import stable_split
from tunerank.schemas import CODE_COLUMNS, FEATURES, LABEL
from tunerank.sources.store import Store
from tunerank.sources.tables import read_table
from tunerank.streaming.batch_table import BatchTable
from tunerank.streaming.feeds import read_feed, process_available_batches


def stream_judgements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the judgement list as search results arrive, including results of repeated searches.

    All hits for a query are retained, not just the top ten, because a later drop in one hit's score can move another
    hit back into the top ten.
    """
    store = Store(spark, output_dir)
    hits_df = prune_source_fields(read_feed(spark, data_dir, "saved_hits"))
    hits_table = BatchTable(
        store, "live_hits", hits_df.schema, newest_hits, keys=["word"]
    )

    def get_latest_lists(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.max("batch_id").alias("batch_id"),
            F.max_by("list", "batch_id").alias("list"),
        )

    judgement_type = "struct<_id: string, _score: double, hit_pos: bigint, point: double, rank_score: bigint>"
    judgements_table = BatchTable(
        store,
        "live_judgements",
        f"word string, batch_id bigint, list array<{judgement_type}>",
        get_latest_lists,
    )

    def recompute_judgements(batch_df: DataFrame, batch_id: int) -> None:
        queries_df = (
            hits_table.add(batch_id, newest_hits(batch_df)).select("word").distinct()
        )
        list_expr = F.expr(
            "collect_list(struct(_id, _score, hit_pos, point, rank_score)) AS list"
        )
        judged_df = (
            judge(top_k_hits(hits_table.read(matching=queries_df)))
            .groupBy("word")
            .agg(list_expr)
        )
        # A query with no remaining judgements gets a null list, which acts as a tombstone for its previous list.
        judgements_table.add(
            batch_id,
            queries_df.join(judged_df, "word", "left").withColumn(
                "batch_id", F.lit(batch_id)
            ),
        )

    process_available_batches(hits_df, store, "judgements", recompute_judgements)
    return judgements_table.read().selectExpr("word", "inline(list)")


def stream_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain as search results arrive, and publish the candidate if its MSE is lower than the serving model's.

    Both models are evaluated on a holdout set that no candidate trains on. Batches only store their hits; a single
    candidate is trained once the backlog is processed. Returns one decision per backlog, keyed by its last batch id,
    with the resulting ``serving_version``: 0 for the saved model, otherwise the publishing batch's id plus 1.
    """
    store = Store(spark, output_dir)
    hits_df = prune_source_fields(
        read_feed(spark, data_dir, "saved_hits"), CODE_COLUMNS
    )
    hits_table = BatchTable(store, "training_hits", hits_df.schema, newest_hits)
    schema = """batch_id bigint, train_rows bigint, test_rows bigint, serving_mse double, candidate_mse double,
                 published boolean, serving_version bigint"""
    decisions_table = BatchTable(store, "model_decisions", schema)

    def load_model(version: int) -> RankingModel:
        nodes_df = (
            store.read(f"model_versions/{version}")
            if version
            else read_table(spark, data_dir, "saved_model")
        )
        return RankingModel.from_table(nodes_df)

    def refresh_model(batch_id: int) -> None:
        split_df = stable_split(
            build_training_matrix(judge(top_k_hits(hits_table.read())))
        ).select(*FEATURES, LABEL, "is_test")
        dataset_df, split_metrics = materialize_measured(
            split_df, train_rows="count_if(NOT is_test)"
        )
        store.load_or_compute(
            f"model_versions/{batch_id + 1}",
            lambda: train_model(
                dataset_df.filter("NOT is_test"), registry.load_parameters(store)
            ).model_nodes(spark),
        )
        (serving_version,) = (
            decisions_table.read(before=batch_id)
            .selectExpr("coalesce(max(serving_version), 0)")
            .first()
        )
        candidate = load_model(batch_id + 1)
        evaluation_df = candidate.predict(
            load_model(serving_version).predict(
                dataset_df.filter("is_test"), "serving"
            ),
            "candidate",
        ).agg(
            F.count("*").alias("test_rows"),
            mean_squared_error(prediction="serving").alias("serving_mse"),
            mean_squared_error(prediction="candidate").alias("candidate_mse"),
        )
        decision_df = evaluation_df.selectExpr(
            "*",
            f"{batch_id} AS batch_id",
            f"{split_metrics['train_rows']} AS train_rows",
            "coalesce(candidate_mse < serving_mse, false) AS published",
            f"IF(published, {batch_id + 1}, {serving_version}) AS serving_version",
        )
        decision_df, decision_metrics = materialize_measured(
            decision_df, published="bool_or(published)"
        )
        if decision_metrics["published"]:
            registry.save_model(store, candidate, FeatureSet())
            registry.export_model(store, candidate)
        decisions_table.add(batch_id, decision_df)

    process_available_batches(
        hits_df,
        store,
        "model_refresh",
        lambda batch_df, batch_id: hits_table.add(batch_id, newest_hits(batch_df)),
    )
    if decisions_table.batch_count() < hits_table.batch_count():
        with scratch_scope(spark):
            refresh_model(hits_table.batch_count() - 1)
    return decisions_table.read()


JOBS = (stream_judgements, stream_model_refresh)
