"""Jobs that apply and evaluate the stored ranking model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.learning import registry
from tunerank.learning.evaluation import mean_squared_error, ranking_quality
from tunerank.learning.features import FeatureSet
from tunerank.learning.model import RankingModel
from tunerank.operators.grading import with_grades
from tunerank.operators.judgements import attach_source, with_text_position
from tunerank.operators.lineage import scratch_scope
from tunerank.operators.search import SearchBatch
from tunerank.operators.track_index import INDEX
from tunerank.plans.indexing import get_or_build_index
from tunerank.plans.searches import read_distinct_queries
from tunerank.plans.training import load_feature_rows, load_split_rows
from tunerank.schemas import CODE_COLUMNS, LABEL
from tunerank.sources.provenance import INPUT, Provenance, StaleOutputError
from tunerank.sources.store import Store
from tunerank.sources.tables import read_table


def saved_model(spark: SparkSession, data_dir: str) -> RankingModel:
    return RankingModel.from_table(read_table(spark, data_dir, "saved_model"))


def predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every saved judgement with the stored model."""
    return (
        saved_model(spark, data_dir)
        .predict(load_feature_rows(spark, data_dir))
        .select("word", "_id", "prediction")
    )


def saved_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's train and test MSE, alongside a baseline that predicts the training mean."""
    split_rows = load_split_rows(spark, data_dir)
    (training_mean,) = split_rows.filter("NOT is_test").agg(F.avg(LABEL)).first()
    predictions = (
        saved_model(spark, data_dir)
        .predict(split_rows)
        .withColumn("baseline", F.lit(training_mean).cast("double"))
    )
    return predictions.groupBy("is_test").agg(
        F.count("*").alias("row_count"),
        mean_squared_error().alias("mse"),
        mean_squared_error(prediction="baseline").alias("baseline_mse"),
    )


def error_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error after each boosting stage, to help choose the number of trees."""
    return saved_model(spark, data_dir).staged_errors(load_split_rows(spark, data_dir))


def rerank_saved_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each saved query's hits with the stored model."""
    reranked = saved_model(spark, data_dir).rerank(
        with_text_position(load_feature_rows(spark, data_dir), "old_pos")
    )
    return reranked.select("word", "_id", "prediction", "old_pos", "new_pos")


def search_and_rerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all logged queries as a batch: retrieve the top ten text hits and rerank them with the stored model.

    Uses the index and model in ``output_dir``. A missing index is built, and a missing model falls back to
    ``saved_model``. Hits are scored on the features the model was trained with. Raises ``StaleOutputError`` if the
    model uses encoded keys that the index has since renumbered. Incremental updates preserve the encoding, so they
    do not invalidate the model.
    """
    store = Store(spark, output_dir)
    index = get_or_build_index(store, data_dir)
    if model_version := store.current("model"):
        model = registry.load_model(store)
        feature_set = registry.load_model_feature_set(store)
        uses_codes = feature_set.document_fields & set(CODE_COLUMNS)
        if uses_codes and model_version.description.get("numbering") not in (
            None,
            index.numbering,
        ):
            raise StaleOutputError(
                "'model' was trained on the key codes of another index; run rebuild_stale_outputs"
            )
    else:
        model = saved_model(spark, data_dir)
        feature_set = FeatureSet()
    source_names = (
        INDEX,
        "model" if model_version else INPUT + "saved_model",
        INPUT + "search_requests",
    )
    sources = Provenance(store, data_dir).sources(*source_names)
    with scratch_scope(spark):
        hits = SearchBatch(
            read_distinct_queries(spark, data_dir), index.text
        ).top_k_hits()
        hits_with_features = feature_set.attach(
            attach_source(hits, index.find(hits.select("_id")))
        )
        reranked = model.rerank(hits_with_features).select(
            *hits.columns, "prediction", "new_pos"
        )
        return store.write("reranked_hits", reranked, sources=sources)


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the text, point and stored model rankings against the relevance grades."""
    graded = with_text_position(
        with_grades(load_feature_rows(spark, data_dir)), "text_pos"
    )
    reranked = saved_model(spark, data_dir).rerank(graded)
    return ranking_quality(
        reranked, {"text": "text_pos", "point": "rank_score", "model": "new_pos"}
    )


JOBS = (
    predict_with_saved_model,
    saved_model_error,
    error_by_tree_count,
    rerank_saved_hits,
    search_and_rerank,
    compare_rankers,
)
