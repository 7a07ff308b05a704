"""Judgement lists: each query's hits ranked by the catalogue's ``point`` score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.functions.numbers import is_finite
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import (
    dense_ids,
    latest_per_group,
    position_in_group,
    top_k,
)
from tunerank.operators.search import HITS_PER_QUERY, SearchBatch
from tunerank.operators.track_index import TrackIndex
from tunerank.schemas import CODE_COLUMNS, DOCUMENT_FIELDS, KEY_COLUMNS

JUDGEMENT_COLUMNS = ("word", "_id", "query", "_score", "hit_pos", "point", "rank_score")


def attach_point(
    hits: DataFrame, documents: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Join each hit to its document to add ``point`` and any extra ``fields``."""
    return hits.join(documents.selectExpr("id AS _id", "point", *fields), "_id")


def attach_source(
    hits: DataFrame, documents: DataFrame, join_key: str = "_id"
) -> DataFrame:
    """Add each hit's full document as the ``_source`` struct, joining on either ``_id`` or ``id_ind``."""
    sources = documents.withColumn("_id", F.col("id")).select(
        join_key, F.struct(*DOCUMENT_FIELDS).alias("_source")
    )
    return hits.join(sources, join_key).select(*hits.columns, "_source")


def flatten_source(
    hits: DataFrame, fields: Sequence[str] = (*KEY_COLUMNS, *CODE_COLUMNS, "point")
) -> DataFrame:
    """Replace ``_source`` with the given fields as top-level columns. A null ``_source`` yields null values."""
    return hits.select("*", *(f"_source.{field}" for field in fields)).drop("_source")


def prune_source_fields(hits: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Prune ``_source`` to ``point`` and the given fields to avoid reading or shuffling the rest."""
    selected_fields = (
        f"_source.{field}" for field in DOCUMENT_FIELDS if field in (*fields, "point")
    )
    return hits.withColumn("_source", F.struct(*selected_fields))


def newest_hits(saved: DataFrame) -> DataFrame:
    """Return the latest saved hit with a finite score and point for each word and track."""
    valid = saved.filter("word IS NOT NULL AND _id IS NOT NULL").filter(
        is_finite("_score") & is_finite("_source.point")
    )
    return latest_per_group(valid, ["word", "_id"], ["seq"])


def top_k_hits(saved: DataFrame, k: int = HITS_PER_QUERY) -> DataFrame:
    """Return each word's top ``k`` saved hits by text score, adding ``hit_pos`` and the ``point`` from ``_source``."""
    return top_k(
        saved.drop("seq"), ["word"], [F.desc("_score"), "_id"], k, "hit_pos"
    ).select("*", "_source.point")


def assign_query_ids(hits: DataFrame) -> DataFrame:
    """Add ``query``, a 0-based id assigned in lexicographic order to the words that have a hit."""
    hits = materialize(hits)
    return hits.join(
        _build_query_ids(hits.filter("hit_pos = 0").select("word")), "word"
    )


def _build_query_ids(words: DataFrame) -> DataFrame:
    return dense_ids(words, ["word"], "query")


def drop_zero_point(hits: DataFrame) -> DataFrame:
    """Keep hits with a non-zero ``point``. This runs after top-k selection, so dropped hits are not replaced."""
    return hits.filter("point <> 0")


def rank_by_point(hits: DataFrame, by: Sequence[str] = ("word",)) -> DataFrame:
    """Add ``rank_score``, the 0-based position by descending ``point``, breaking ties by ``hit_pos``."""
    return hits.withColumn(
        "rank_score", position_in_group(by, [F.desc("point"), "hit_pos"])
    )


def with_text_position(judgements: DataFrame, output_col: str) -> DataFrame:
    """Add the position by text score, without the gaps that dropped hits leave in ``hit_pos``."""
    return judgements.withColumn(output_col, position_in_group(["word"], ["hit_pos"]))


def judge(hits: DataFrame, by: Sequence[str] = ("word",)) -> DataFrame:
    """Build judgements from each word's top hits, which must have ``hit_pos`` and ``point`` columns."""
    return rank_by_point(drop_zero_point(hits), by)


def judge_searches(
    words: DataFrame, index: TrackIndex, fields: Sequence[str], k: int = HITS_PER_QUERY
) -> tuple[DataFrame, DataFrame]:
    """Search for distinct words and build judgements once per ``search``, shared by words with identical tokens.

    Returns the judgements with the given document fields, and a mapping from each ``word`` that has a hit to its
    ``search`` and ``query``. Joining the two last keeps the query text out of the earlier shuffles.
    """
    batch = SearchBatch(words, index.text)
    hits = batch.hits_per_search(k)
    matched_queries = batch.queries.join(
        hits.filter("hit_pos = 0"), "search", "left_semi"
    )
    return judge(
        attach_point(hits, index.documents, fields), ["search"]
    ), _build_query_ids(matched_queries)


def build_judgements(
    words: DataFrame, index: TrackIndex, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Search for distinct words and build their judgements. The wide ``_source`` is joined last, on ``id_ind``."""
    judgements, query_ids = judge_searches(words, index, ["id_ind"], k)
    enriched = attach_source(
        judgements.drop("_id", "point").join(query_ids, "search"),
        index.documents,
        "id_ind",
    )
    return enriched.selectExpr("*", "_source.id AS _id", "_source.point").select(
        *JUDGEMENT_COLUMNS, "_source"
    )
