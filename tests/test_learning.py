"""Tests for model training, tuning, persistence and inference."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx
from tests.support import run_duckdb_query, write_tables
from tunerank.plans import training
from tunerank.plans.judging_sql import GRADE_RELEVANCE
from tunerank.plans.training_sql import TRAINING_SPLIT, TUNING_SAMPLE
from tunerank.sources.store import Store


def decile_baseline_error(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, label_col: str = "_score"
) -> float:
    """Return the test MSE of predicting the mean label per `point` decile, a baseline a useful model must approach."""
    bin_edges = np.quantile(train_pdf["point"], np.arange(1, 10) / 10)
    means = train_pdf.groupby(np.searchsorted(bin_edges, train_pdf["point"]))[
        label_col
    ].mean()
    return (
        (
            test_pdf[label_col]
            - means[np.searchsorted(bin_edges, test_pdf["point"])].to_numpy()
        )
        ** 2
    ).mean()


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("model"))
    predictions_pdf = training.train_ranking_model(
        spark, medium_dir, store.root
    ).toPandas()
    return store, run_duckdb_query(TRAINING_SPLIT, medium_dir).to_pandas().merge(
        predictions_pdf, how="outer"
    )


def test_model_is_accurate_on_held_out_rows(trained):
    store, pdf = trained
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]
    test_mse = ((test_pdf["_score"] - test_pdf.prediction) ** 2).mean()
    assert np.isfinite(pdf.prediction).all()
    assert ((train_pdf["_score"] - train_pdf.prediction) ** 2).mean() < train_pdf[
        "_score"
    ].var(ddof=0)
    assert test_mse <= 1.1 * decile_baseline_error(train_pdf, test_pdf)
    assert [
        *pdf.test_mse.unique(),
        store.read_object("model_report")["test_mse"],
    ] == approx([test_mse] * 2)


@pytest.mark.overlap
def test_model_learns_from_narrow_range_features(spark, tmp_path):
    sources = ({"point": 100 + i * 1e-4, "id_ind": 1_000_000 + i} for i in range(2000))
    hits = [
        {
            "seq": i,
            "word": f"w{i}",
            "_id": "t",
            "_score": 1.0 if i < 1000 else 5.0,
            "_source": source,
        }
        for i, source in enumerate(sources)
    ]
    data_dir = write_tables(tmp_path, saved_hits=hits)
    pdf = (
        run_duckdb_query(TRAINING_SPLIT, data_dir)
        .to_pandas()
        .merge(training.train_ranking_model(spark, data_dir).toPandas())
    )
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]
    assert ((train_pdf["_score"] - train_pdf.prediction) ** 2).mean() < train_pdf[
        "_score"
    ].var(ddof=0)
    assert pdf.test_mse[0] <= 1.25 * decile_baseline_error(train_pdf, test_pdf)


@pytest.mark.overlap
def test_graded_ranker_generalises_to_unseen_queries(spark, medium_dir, tmp_path):
    predictions_pdf = training.train_graded_ranker(
        spark, medium_dir, tmp_path
    ).toPandas()
    pdf = (
        run_duckdb_query(TRAINING_SPLIT, medium_dir)
        .to_pandas()
        .merge(run_duckdb_query(GRADE_RELEVANCE, medium_dir).to_pandas())
    )
    is_held_out = pdf.word.isin(predictions_pdf.word)
    assert predictions_pdf.word.nunique() == -(-pdf.word.nunique() // 5)
    assert len(predictions_pdf) == len(predictions_pdf.merge(pdf)) == is_held_out.sum()
    test_mse = ((predictions_pdf.grade - predictions_pdf.predicted_grade) ** 2).mean()
    assert test_mse <= 1.1 * decile_baseline_error(
        pdf[~is_held_out], pdf[is_held_out], "grade"
    )
    assert (
        predictions_pdf.sort_values("new_pos")
        .groupby("word")
        .predicted_grade.is_monotonic_decreasing.all()
    )
    assert (
        len(PipelineModel.load(Store(spark, tmp_path).path("graded_model")).stages) == 2
    )
