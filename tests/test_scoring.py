"""Tests that compiled models match tree traversal and that batched training matches tree-by-tree training."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tunerank.plans import reranking

THRESHOLDS = [i / 4 for i in range(-15, 16)]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reranking_plan_has_no_python_operators(spark, small_dir):
    assert "Python" not in get_executed_plan(
        reranking.rerank_saved_hits(spark, small_dir)
    )


def make_synthetic_df(spark, num_rows: int):
    feature_exprs = (
        "sin(id) AS a",
        "cos(3 * id) + sin(id) AS b",
        "id % 5 AS c",
        "sin(id * id) AS d",
    )
    return (
        spark.range(num_rows)
        .selectExpr(*feature_exprs)
        .selectExpr("*", "a * b + c + sin(9 * d) AS y")
    )
