"""Jobs that prepare training data, and tune, train and export ranking models."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.functions.numbers import is_finite
from tunerank.learning import registry
from tunerank.learning.boosting import train_model
from tunerank.learning.evaluation import with_test_error
from tunerank.learning.features import FeatureSet, build_training_matrix
from tunerank.learning.graded import fit_grade_model
from tunerank.learning.model import RankingModel, order_by_prediction
from tunerank.learning.parameters import GRID, Grid, Parameters
from tunerank.learning.registry import FeatureSetChoice, output_name
from tunerank.learning.tuning import grid_search, random_search, score_table
from tunerank.operators.documents import build_track_documents
from tunerank.operators.grading import with_grades
from tunerank.operators.judgements import prune_source_fields
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import position_in_group, union_with_label
from tunerank.operators.sampling import (
    draw_queries,
    select_head_and_tail_hits,
    sample_for_tuning,
    train_test_split,
)
from tunerank.plans.indexing import find_index
from tunerank.plans.judging import import_judgement_file, saved_judgements
from tunerank.plans.ranks import saved_ranks
from tunerank.schemas import (
    CODE_COLUMNS,
    FEATURES,
    LABEL,
    POPULARITY_COLUMNS,
    RANK_COLUMNS,
)
from tunerank.sources.provenance import INPUT, Provenance, store_for
from tunerank.sources.store import Sources, Store
from tunerank.sources.tables import read_table

# Feature sets to compare: the model's default features, and the point score's factors as separate features.
RIVAL_FEATURE_SETS = {
    "default": FEATURES,
    "factors": (*POPULARITY_COLUMNS, *RANK_COLUMNS),
}


class TrainingSet(NamedTuple):
    """Judgements with an ``is_test`` flag and a ``features`` struct, plus the provenance of the judgement list."""

    rows: DataFrame
    feature_set: FeatureSet
    sources: Sources

    def training_side(self) -> DataFrame:
        return self.rows.filter("NOT is_test").filter(
            is_finite("point") & is_finite(LABEL)
        )

    def tuning_sample(self) -> DataFrame:
        return sample_for_tuning(self.training_side()).select(
            "fold", "features.*", LABEL
        )


def _validated_judgement_sources(store: Store, data_dir: str) -> Sources:
    """Return the judgement list's provenance. Raises if a stored list is stale relative to the index or ranks."""
    Provenance(store).require_current("judgements")
    return Provenance(store, data_dir).sources(
        "judgements" if store.has("judgements") else INPUT + "saved_hits"
    )


def _load_judgements(store: Store, data_dir: str, fields: Iterable[str]) -> DataFrame:
    """Load the stored judgements with a finite point score, falling back to judgements from the saved hits.

    ``_source`` is pruned to ``fields``.
    """
    if store.has("judgements"):
        return prune_source_fields(store.read("judgements"), tuple(fields)).filter(
            is_finite("point")
        )
    return saved_judgements(store.spark, data_dir, *fields)


def _split_judgements(store: Store, data_dir: str, fields: Iterable[str]) -> DataFrame:
    columns = "word", "_id", "hit_pos", "point", LABEL, "_source"
    return train_test_split(_load_judgements(store, data_dir, fields).select(*columns))


def load_feature_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load judgements from ``output_dir``, falling back to the saved hits, with the default features as columns."""
    store = Store(spark, output_dir)
    feature_rows = build_training_matrix(
        _load_judgements(store, data_dir, CODE_COLUMNS)
    )
    return materialize(feature_rows) if store.has("judgements") else feature_rows


def load_split_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feature rows and add the ``is_test`` flag of the train/test split."""
    feature_rows = load_feature_rows(spark, data_dir, output_dir)
    return train_test_split(
        feature_rows.select("word", "_id", "hit_pos", *FEATURES, LABEL)
    )


def build_training_set(store: Store, data_dir: str) -> TrainingSet:
    """Split the stored judgements, or else the saved ones, into train and test and attach the store's feature set."""
    sources = _validated_judgement_sources(store, data_dir)
    feature_set = registry.load_feature_set(store)
    split_rows = _split_judgements(store, data_dir, feature_set.document_fields)
    return TrainingSet(feature_set.attach(split_rows), feature_set, sources)


def fit_and_save(
    store: Store, dataset: TrainingSet, trial: str | None = None
) -> RankingModel:
    """Train a model with the store's hyperparameters and save it with metadata about its training data."""
    train_rows = dataset.training_side()
    parameters = registry.load_parameters(store)
    metadata = (
        train_rows.selectExpr(
            "count(*) AS training_rows", "coalesce(sum(point), 0D) AS point_sum"
        )
        .first()
        .asDict()
    )
    metadata["sources"] = {
        **dataset.sources,
        **Provenance(store).sources("parameters", output_name("feature_set", trial)),
    }
    if judgements_version := store.current("judgements"):
        metadata["numbering"] = judgements_version.description.get("numbering")
    model = train_model(
        train_rows.select("features.*", LABEL), parameters, dataset.feature_set.names
    )
    registry.save_model(store, model, dataset.feature_set, trial, **metadata)
    return model


def predict_and_report(
    store: Store, model: RankingModel, rows: DataFrame, trial: str | None = None
) -> DataFrame:
    """Add ``prediction`` and ``test_mse`` to the split rows, and write the test MSE to the model report."""
    predictions, test_mse = with_test_error(model.predict(rows).drop("features"))
    sources = Provenance(store).sources(output_name("model", trial))
    store.write_object(
        output_name("model_report", trial), {"test_mse": test_mse}, sources
    )
    return predictions


def log_feature_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: FeatureSetChoice | None = FEATURES,
) -> DataFrame:
    """Store a feature set and compute its values for every saved query-track pair against the current index.

    ``feature_set`` is a list of document fields or the path to a JSON definition. It overwrites the stored feature
    set, which later training runs use. Pass None to evaluate the stored feature set instead.
    """
    feature_set = registry.resolve_feature_set(Store(spark, output_dir), feature_set)
    if index := find_index(spark, output_dir):
        documents = index.documents
    else:
        documents = materialize(
            build_track_documents(
                read_table(spark, data_dir, "tracks"), saved_ranks(spark, data_dir)
            )
        )
    query_track_pairs = (
        read_table(spark, data_dir, "saved_hits")
        .select("word", "_id")
        .dropna()
        .distinct()
    )
    return feature_set.log_features(query_track_pairs, documents)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the saved judgements to feature rows with a deterministic 80/20 train/test split."""
    return load_split_rows(spark, data_dir).drop("hit_pos")


def sample_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all judgements for a deterministic sample of 1,000 saved queries."""
    return draw_queries(saved_judgements(spark, data_dir)).select(
        "word", "_id", "sample_pos", "_score", "point"
    )


def head_tail_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each saved query's judgements to the top four and bottom three by text score."""
    sample = select_head_and_tail_hits(saved_judgements(spark, data_dir))
    return sample.select("word", "_id", "side", "list_pos", "_score", "point")


def tuning_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a small, fold-labelled sample for hyperparameter tuning, from training rows only."""
    sample = sample_for_tuning(
        load_split_rows(spark, data_dir, output_dir).filter("NOT is_test")
    )
    return sample.select("word", "_id", "side", "fold", *FEATURES, LABEL)


def tune_model_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = GRID,
    force: bool = False,
) -> DataFrame:
    """Run a full cross-validated grid search and store the best hyperparameters.

    Stored scores are reused if the grid, judgements and feature set are unchanged.
    """
    store = Store(spark, output_dir)
    feature_names = registry.load_feature_set(store).names
    provenance = Provenance(store, data_dir)
    param_grid = {name: list(values) for name, values in grid.items()}
    sources = {
        **_validated_judgement_sources(store, data_dir),
        **provenance.sources("feature_set", grid=param_grid),
    }
    if force or not provenance.is_current("tuning", sources):
        with store.new_parts("tuning", sources) as parts:
            sample = build_training_set(store, data_dir).tuning_sample()
            parts.write(
                "scores", score_table(spark, grid_search(sample, grid, feature_names))
            )
    scores = store.parts("tuning").read("scores")
    _save_best_params(store, scores)
    return scores


def approx_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, grid: Grid = GRID
) -> DataFrame:
    """Find and store near-optimal hyperparameters with a random search over about 5% of the grid."""
    store = Store(spark, output_dir)
    dataset = build_training_set(store, data_dir)
    return _save_best_params(
        store,
        score_table(
            spark,
            random_search(dataset.tuning_sample(), grid, dataset.feature_set.names),
        ),
    )


def _save_best_params(store: Store, scores: DataFrame) -> DataFrame:
    best_params = scores.filter("is_best").drop("is_best")
    registry.save_parameters(
        store, Parameters(**best_params.drop("cv_mse").first().asDict())
    )
    return best_params


def train_ranking_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: Parameters | str | None = None,
    feature_set: FeatureSetChoice | None = None,
    judgement_file: str | None = None,
) -> DataFrame:
    """Train, save and evaluate the boosted-tree model on the stored judgements, falling back to the saved ones.

    ``parameters`` and ``feature_set`` may be paths to JSON files, and overwrite the stored values. If omitted, the
    values in ``output_dir`` (e.g. from a tuning run) are used, falling back to the defaults. ``judgement_file``
    overwrites the stored judgement list.
    """
    store = Store(spark, output_dir)
    registry.choose_parameters(store, parameters)
    registry.resolve_feature_set(store, feature_set)
    if judgement_file:
        import_judgement_file(store, judgement_file)
    dataset = build_training_set(store, data_dir)
    predictions = predict_and_report(store, fit_and_save(store, dataset), dataset.rows)
    return predictions.select("word", "_id", LABEL, "is_test", "prediction", "test_mse")


def export_model_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model and export its trees and feature set name for reranking in a search service."""
    store = Store(spark, output_dir)
    registry.export_model(
        store, fit_and_save(store, build_training_set(store, data_dir))
    )
    return store.read("model")


def model_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the model and return its feature importances."""
    store = Store(spark, output_dir)
    return fit_and_save(store, build_training_set(store, data_dir)).feature_importance(
        spark
    )


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_sets: Mapping[str, Sequence[str]] = RIVAL_FEATURE_SETS,
) -> DataFrame:
    """Train a model on each named list of document fields, rerank the judgements and flag the best feature set.

    All feature sets use the stored hyperparameters and the same train/test split. Each is stored under
    ``trials/<name>`` with its logged features, model and error, and every step loads its inputs from there.
    ``is_best`` marks the lowest ``test_mse``, with ties broken by input order. The result is empty if there are no
    training rows.
    """
    store = Store(spark, output_dir)
    candidates = [FeatureSet(*item) for item in feature_sets.items()]
    if not candidates:
        raise ValueError("there is no feature set to compare")
    for candidate in candidates:
        registry.save_feature_set(store, candidate, trial=candidate.name)
    sources = _validated_judgement_sources(store, data_dir)
    rows = _split_judgements(
        store,
        data_dir,
        {field for candidate in candidates for field in candidate.document_fields},
    )
    reranked = {
        name: _evaluate_feature_set(store, name, rows, sources) for name in feature_sets
    }

    best_trial = min(
        feature_sets,
        key=lambda name: store.read_object(output_name("model_report", name))[
            "test_mse"
        ]
        or 0,
    )
    is_fitted = (
        store.require(output_name("model", best_trial)).description["training_rows"] > 0
    )
    return (
        union_with_label(reranked, "feature_set")
        .withColumn("is_best", F.col("feature_set") == best_trial)
        .filter(F.lit(is_fitted))
    )


def _evaluate_feature_set(
    store: Store, trial: str, rows: DataFrame, sources: Sources
) -> DataFrame:
    feature_set = registry.load_feature_set(store, trial)
    feature_sources = {
        **sources,
        **Provenance(store).sources(output_name("feature_set", trial)),
    }
    feature_rows = store.write(
        output_name("logged_features", trial),
        feature_set.attach(rows),
        sources=feature_sources,
    )
    fit_and_save(store, TrainingSet(feature_rows, feature_set, sources), trial)
    hits = registry.load_model_feature_set(store, trial).attach(rows)
    reranked = order_by_prediction(
        predict_and_report(store, registry.load_model(store, trial), hits, trial)
    )
    return reranked.select(
        "word", "_id", LABEL, "is_test", "prediction", "new_pos", "test_mse"
    )


def train_graded_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict relevance grades from text score and document features, and rerank held-out queries."""
    graded = materialize(with_grades(load_feature_rows(spark, data_dir)))
    split_rows = graded.join(
        train_test_split(graded.select("word").distinct(), keys=["word"]), "word"
    )
    model = fit_grade_model(materialize(split_rows.filter("NOT is_test")))
    with store_for(spark, data_dir, output_dir, "saved_hits").new_version(
        "graded_model"
    ) as folder:
        model.save(folder)
    predictions = model.transform(split_rows.filter("is_test"))
    new_pos = position_in_group(
        ["word"], [predictions["predicted_grade"].desc(), "hit_pos"]
    )
    return predictions.select(
        "word", "_id", "grade", "predicted_grade", new_pos.alias("new_pos")
    )


JOBS = (
    log_feature_set,
    training_split,
    sample_queries,
    head_tail_sample,
    tuning_sample,
    tune_model_parameters,
    approx_parameter_search,
    train_ranking_model,
    export_model_trees,
    model_feature_importance,
    compare_feature_sets,
    train_graded_ranker,
)
