"""Ranking feature definitions that can be serialized, edited and converted to column expressions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tunerank.functions.numbers import finite_or_null
from tunerank.functions.text import tokens
from tunerank.schemas import CODE_COLUMNS, DOCUMENT, FEATURES, TEXT_FIELDS

MISSING_VALUE = -1

NUMERIC_FIELDS = tuple(
    field.name for field in DOCUMENT if isinstance(field.dataType, NumericType)
)

# Names reserved by feature logs, training tables and models.
RESERVED_NAMES = frozenset(
    {"word", "matched", "hit_pos", "is_test", "fold", "lot", "task", "leaf"}
)


@dataclass(frozen=True)
class Feature:
    """A feature equal to a numeric document field if the query shares a token with any of ``match_fields``, else 0.

    Null and non-finite values are imputed as -1. ``point`` is not imputed, as training skips rows where it is missing.
    """

    name: str
    value_field: str
    match_fields: tuple[str, ...] = TEXT_FIELDS

    def __post_init__(self):
        if self.value_field not in NUMERIC_FIELDS:
            raise ValueError(
                f"'{self.value_field}' is not one of the numeric fields {', '.join(NUMERIC_FIELDS)}"
            )
        if not self.match_fields or not set(self.match_fields) <= set(TEXT_FIELDS):
            raise ValueError(
                f"feature '{self.name}' must match on some of {', '.join(TEXT_FIELDS)}"
            )
        if (
            not re.fullmatch("[a-z][a-z0-9_]*", self.name)
            or self.name in RESERVED_NAMES
        ):
            raise ValueError(f"'{self.name}' cannot name a feature")

    @property
    def matches_every_hit(self) -> bool:
        return set(self.match_fields) == set(TEXT_FIELDS)

    def of_hit(self) -> Column:
        """Return the feature value for a hit, assuming ``word`` matches at least one text field of ``_source``."""
        field = f"_source.{self.value_field}"
        value = (
            F.col(field)
            if self.value_field == "point"
            else F.coalesce(finite_or_null(field), F.lit(MISSING_VALUE))
        )
        value = value.cast("double")
        return (
            value
            if self.matches_every_hit
            else F.when(_matches_query(self.match_fields), value).otherwise(0.0)
        )


class FeatureSet:
    """A named, ordered set of features. A field name is shorthand for a same-named feature matching all text fields."""

    def __init__(
        self, name: str = "music_features", features: Sequence[Feature | str] = FEATURES
    ):
        self.name = name
        self.features = tuple(
            spec if isinstance(spec, Feature) else Feature(spec, spec)
            for spec in features
        )
        self.names = tuple(feature.name for feature in self.features)
        if not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ValueError(f"'{name}' cannot name a feature set")
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"feature set '{name}' needs at least one feature, and each name only once"
            )

    @classmethod
    def parse(cls, definition: Mapping) -> "FeatureSet":
        """Deserialize the output of ``describe``. Only ``name`` is required for each feature."""
        features = [
            Feature(
                spec["name"],
                spec.get("value_field", spec["name"]),
                tuple(spec.get("match_fields", TEXT_FIELDS)),
            )
            for spec in definition["featureset"]["features"]
        ]
        return cls(definition["featureset"]["name"], features)

    def describe(self) -> dict:
        """Return a JSON-serializable definition that a search service can use to compute the same features."""
        features = [
            {
                **vars(feature),
                "match_fields": list(feature.match_fields),
                "params": ["keywords"],
            }
            for feature in self.features
        ]
        return {"featureset": {"name": self.name, "features": features}}

    @property
    def document_fields(self) -> set[str]:
        """The fields of ``_source`` that ``attach`` reads."""
        text_fields = (
            field
            for feat in self.features
            if not feat.matches_every_hit
            for field in feat.match_fields
        )
        return {*text_fields, *(feat.value_field for feat in self.features)}

    def attach(self, hits_df: DataFrame) -> DataFrame:
        """Replace the ``_source`` column of search hits or judgements with a ``features`` struct."""
        columns = (feature.of_hit().alias(feature.name) for feature in self.features)
        return hits_df.withColumn("features", F.struct(*columns)).drop("_source")

    def log_features(self, pairs_df: DataFrame, documents_df: DataFrame) -> DataFrame:
        """Add ``matched`` and feature columns to arbitrary ``(word, _id)`` pairs. Missing documents never match."""
        source_struct = F.struct(*sorted({*self.document_fields, *TEXT_FIELDS})).alias(
            "_source"
        )
        joined_df = pairs_df.join(
            documents_df.select(F.col("id").alias("_id"), source_struct), "_id", "left"
        )
        columns = (
            F.when(F.col("matched"), feat.of_hit()).otherwise(0.0).alias(feat.name)
            for feat in self.features
        )
        return joined_df.withColumn("matched", _matches_query(TEXT_FIELDS)).select(
            *pairs_df.columns, "matched", *columns
        )


def _matches_query(fields: Sequence[str]) -> Column:
    document_tokens = tokens(
        F.concat_ws(" ", *(f"_source.{field}" for field in fields))
    )
    return F.coalesce(F.arrays_overlap(tokens("word"), document_tokens), F.lit(False))


def build_training_matrix(judgements_df: DataFrame) -> DataFrame:
    """Replace ``_source`` with the three encoded key columns. The judgements already include ``point``."""
    code_exprs = (
        f"coalesce(_source.{column}, {MISSING_VALUE}) AS {column}"
        for column in CODE_COLUMNS
    )
    return judgements_df.selectExpr("*", *code_exprs).drop("_source")
