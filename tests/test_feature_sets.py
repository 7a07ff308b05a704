"""Tests for the stored feature sets used in feature logging, training and re-ranking."""

import json

import numpy as np
import pytest
from pytest import approx

from tests.brute_force import tokens
from tests.support import write_tables
from tunerank.learning.features import Feature, FeatureSet
from tunerank.plans import training
from tunerank.plans.judging_sql import JUDGE_SAVED_HITS, JUDGEMENTS_LOAD_OR_COMPUTE
from tunerank.plans.training_sql import TRAINING_SPLIT


@pytest.mark.parametrize(
    ("features", "message"),
    [
        ([], "at least one"),
        (["tempo"], "numeric fields"),
        (["name"], "numeric fields"),
        (["point"] * 2, "only once"),
    ],
)
def test_invalid_feature_sets_are_rejected_before_any_write(
    spark, tmp_path, features, message
):
    with pytest.raises(ValueError, match=message):
        training.compare_feature_sets(
            spark, "unused", tmp_path, {"good": ["point"], "bad": features}
        )
    assert not any(tmp_path.iterdir())


def test_definition_round_trips_through_json_and_names_are_validated():
    definition = FeatureSet(
        "mixed", ["point", Feature("fame", "popularity", ("name",))]
    ).describe()
    assert FeatureSet.parse(json.loads(json.dumps(definition))).describe() == definition
    for create_invalid in (
        lambda: FeatureSet("../up"),
        lambda: Feature("lot", "point"),
        lambda: Feature("a b", "point"),
    ):
        with pytest.raises(ValueError, match="cannot name"):
            create_invalid()
    with pytest.raises(ValueError, match="must match"):
        Feature("fame", "popularity", ("id",))


@pytest.mark.overlap
@pytest.mark.parametrize(("size", "winners"), [(0, []), (1, []), (3, ["default"] * 3)])
def test_selects_first_feature_set_on_tie_and_none_without_training_rows(
    spark, tmp_path, size, winners
):
    hits = [
        {
            "seq": i,
            "word": "w",
            "_id": f"t{i}",
            "_score": 1.0,
            "_source": {"point": 1.0},
        }
        for i in range(size)
    ]
    rows = training.compare_feature_sets(
        spark, write_tables(tmp_path, saved_hits=hits)
    ).collect()
    assert (
        len(rows) == 2 * len(winners)
        and [row.feature_set for row in rows if row.is_best] == winners
    )
