"""A ranker trained on relevance grades, using the text score as a query-dependent feature."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from tunerank.learning.parameters import RANDOM_SEED
from tunerank.operators.grading import LOWEST_GRADE
from tunerank.schemas import FEATURES

GRADE_FEATURES = ("_score", *FEATURES)


def fit_grade_model(
    df: DataFrame, num_trees: int = 30, max_depth: int = 6, seed: int = RANDOM_SEED
) -> PipelineModel:
    """Fit a random forest that outputs ``predicted_grade``. All trees are trained in the same few passes over the data.

    If the training set is empty, the model predicts a constant grade, which leaves the order of hits unchanged.
    """
    if df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {LOWEST_GRADE}D AS predicted_grade FROM __THIS__"
                )
            ]
        )
    regressor = RandomForestRegressor(
        labelCol="grade",
        predictionCol="predicted_grade",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.8",
        seed=seed,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(GRADE_FEATURES), outputCol="features"),
            regressor,
        ]
    ).fit(df)
