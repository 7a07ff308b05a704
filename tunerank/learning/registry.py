"""Registry of the parameters, feature sets and models in a store.

The active feature set and model are stored as ``feature_set`` and ``model``. A ``trial`` writes outputs with the
same names under ``trials/<trial>``, leaving the active ones unchanged.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tunerank.learning.features import FeatureSet
from tunerank.sources import files
from tunerank.sources.store import Store

MODEL_NAME = "track_ranker"

# The model type that learning-to-rank search plugins expect for trees serialized as nested JSON.
PAYLOAD_TYPE = "model/xgboost+json"

# A feature set, the path to its JSON definition, or a list of document fields.
FeatureSetChoice = FeatureSet | str | Sequence[str]


def output_name(name: str, trial: str | None) -> str:
    return f"trials/{trial}/{name}" if trial else name


def save_feature_set(
    store: Store, feature_set: FeatureSet, trial: str | None = None
) -> None:
    store.write_object(output_name("feature_set", trial), feature_set.describe())


def load_feature_set(store: Store, trial: str | None = None) -> FeatureSet:
    """Load the stored feature set, saving the default first if none exists."""
    if not store.has(output_name("feature_set", trial)):
        save_feature_set(store, FeatureSet(), trial)
    return FeatureSet.parse(store.read_object(output_name("feature_set", trial)))


def resolve_feature_set(store: Store, override: FeatureSetChoice | None) -> FeatureSet:
    """Replace the stored feature set with ``override``, if provided, and return the active feature set."""
    if isinstance(override, str):
        override = FeatureSet.parse(json.loads(files.read_text(store.spark, override)))
    if override is not None:
        save_feature_set(
            store,
            (
                override
                if isinstance(override, FeatureSet)
                else FeatureSet(features=override)
            ),
        )
    return load_feature_set(store)


def load_model_feature_set(store: Store, trial: str | None = None) -> FeatureSet:
    """Load the feature set that the stored model was trained on."""
    definition = store.require(output_name("model", trial)).description.get(
        "feature_set"
    )
    return FeatureSet.parse(definition) if definition else FeatureSet()
