"""Track documents: one row per track with its attributes, key codes, ranks and point score."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.functions.numbers import is_finite
from tunerank.functions.scores import point_score
from tunerank.operators.lineage import materialize
from tunerank.operators.relational import dense_ids, latest_per_group
from tunerank.schemas import (
    ATTRIBUTES,
    DOCUMENT_FIELDS,
    ENTITY_KEYS,
    KEY_COLUMNS,
    POPULARITY_COLUMNS,
    TEXT_FIELDS,
)

# When a track has conflicting rows, the version that sorts highest by these columns is indexed.
VERSION_ORDER = (*TEXT_FIELDS, "artists", "albums", *POPULARITY_COLUMNS)
# The update that sorts highest by these columns is the latest.
UPDATE_ORDER = ("changed_at", "update_id")


def dedup_documents(tracks: DataFrame) -> DataFrame:
    """Deduplicate edge rows into the distinct versions of each track, with their ``row_count``."""
    return (
        tracks.filter("id IS NOT NULL")
        .groupBy("id", *ATTRIBUTES)
        .agg(F.count("*").alias("row_count"))
    )


def select_indexed_versions(versions: DataFrame) -> DataFrame:
    """Return the ``id`` and attributes of the version to index for each track."""
    return latest_per_group(versions.select("id", *ATTRIBUTES), ["id"], VERSION_ORDER)


def track_attributes(tracks: DataFrame) -> DataFrame:
    """Return the ``id`` and indexed attributes of each track in an edge list."""
    return select_indexed_versions(dedup_documents(tracks))


def with_version_metadata(versions: DataFrame) -> DataFrame:
    """Add each track's ``version_count`` and an ``is_indexed`` flag marking the version selected for indexing."""
    versions = materialize(versions)
    version = F.struct(*VERSION_ORDER)
    tracks = versions.groupBy("id").agg(
        F.count("*").alias("version_count"), F.max(version).alias("winner")
    )
    return (
        versions.join(materialize(tracks), "id")
        .withColumn("is_indexed", version == F.col("winner"))
        .drop("winner")
    )


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the attributes, ``changed_at`` and ``update_id`` of each track's latest update."""
    return latest_per_group(
        updates.filter("id IS NOT NULL").select("id", *ATTRIBUTES, *UPDATE_ORDER),
        ["id"],
        UPDATE_ORDER,
    )


def with_null_update_metadata(documents: DataFrame) -> DataFrame:
    """Add a null ``changed_at`` and ``update_id``, so that any update takes precedence."""
    return documents.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS changed_at", "bigint(NULL) AS update_id"
    )


def _distinct_keys(df: DataFrame) -> DataFrame:
    return (
        df.filter("id IS NOT NULL")
        .unpivot([], list(KEY_COLUMNS), "key_column", "key_value")
        .distinct()
    )


def _assign_codes(keys: DataFrame) -> DataFrame:
    return dense_ids(keys, ["key_value"], "code", within="key_column").select(
        "key_column", "code", "key_value"
    )


def build_key_dictionary(df: DataFrame) -> DataFrame:
    """Return ``(key_column, code, key_value)`` for track, artist and album keys, each numbered from 0, nulls first."""
    return _assign_codes(_distinct_keys(df))


def _join_on_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right = right.selectExpr("key_column AS other_column", "key_value AS other_value")
    return left.join(
        right, F.expr("key_value <=> other_value AND key_column = other_column"), how
    )


def lookup_existing_codes(dictionary: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the dictionary entries whose keys appear in ``batch``."""
    return _join_on_keys(dictionary, _distinct_keys(batch), "left_semi")


def assign_new_codes(
    existing: DataFrame, batch: DataFrame, code_offsets: Mapping[str, int]
) -> DataFrame:
    """Return dictionary entries for keys not in ``existing``, numbered from ``code_offsets`` for each key column."""
    offset = F.create_map(
        *(F.lit(item) for pair in code_offsets.items() for item in pair)
    )[F.col("key_column")]
    new_entries = _assign_codes(
        materialize(_join_on_keys(_distinct_keys(batch), existing, "left_anti"))
    )
    return new_entries.withColumn("code", F.col("code") + offset)


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``id_ind``, ``artists_ind`` and ``albums_ind``. A null artist or album is encoded like any other value.

    If the dictionary has a ``page_rank`` column, the three rank columns are added as well.
    """
    for entity, column in ENTITY_KEYS.items():
        renames = {"code": f"{column}_ind", "page_rank": f"page_rank_{entity}"}
        entries = dictionary.filter(f"key_column = '{column}'").withColumnsRenamed(
            renames
        )
        join_condition = F.expr(
            "id = key_value" if column == "id" else f"{column} <=> key_value"
        )
        df = df.join(entries, join_condition, "left").drop("key_column", "key_value")
    return df


def filter_valid_ranks(saved_ranks: DataFrame) -> DataFrame:
    """Keep the saved ranks that have a non-null id and a finite value."""
    return saved_ranks.filter("id IS NOT NULL").filter(is_finite("rank_value"))


def dedup_saved_ranks(saved_ranks: DataFrame) -> DataFrame:
    """Deduplicate valid saved ranks into ``(entity, id, page_rank)``, keeping the maximum value for each id."""
    return (
        filter_valid_ranks(saved_ranks)
        .groupBy("entity", "id")
        .agg(F.max("rank_value").alias("page_rank"))
    )


def attach_ranks(documents: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left join the track, artist and album ranks from a materialized table. Missing ranks are null."""
    for entity, column in ENTITY_KEYS.items():
        entity_ranks = ranks.filter(f"entity = '{entity}'").selectExpr(
            f"id AS {column}", f"page_rank AS page_rank_{entity}"
        )
        documents = documents.join(entity_ranks, column, "left")
    return documents


def with_point(attributes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the three rank columns and ``point``."""
    return attach_ranks(attributes, ranks).withColumn("point", point_score())


def build_documents(
    attributes: DataFrame, dictionary: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Build full documents from one row of attributes per track. Extra columns are kept at the end.

    Ranks are first joined to the narrow dictionary, so that the wide rows are shuffled once per key, not twice.
    """
    key_column = F.create_map(
        *(F.lit(name) for pair in ENTITY_KEYS.items() for name in pair)
    )[F.col("entity")]
    keyed_ranks = ranks.select(
        key_column.alias("key_column"), F.col("id").alias("key_value"), "page_rank"
    )
    lookup = materialize(
        dictionary.join(keyed_ranks, ["key_value", "key_column"], "left")
    )
    extra_columns = [
        column for column in attributes.columns if column not in DOCUMENT_FIELDS
    ]
    return (
        encode_ids(attributes, lookup)
        .withColumn("point", point_score())
        .select(*DOCUMENT_FIELDS, *extra_columns)
    )


def build_track_documents(tracks: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build full documents from a track edge list, scanning it only once."""
    versions = materialize(dedup_documents(tracks))
    return build_documents(
        select_indexed_versions(versions), build_key_dictionary(versions), ranks
    )


def upsert_documents(
    existing: DataFrame, updates: DataFrame, key: str = "id"
) -> DataFrame:
    """Upsert full documents by ``key``. ``updates`` must have at most one row per key."""
    return existing.join(updates.select(key), key, "left_anti").unionByName(updates)


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the documents added or changed from ``old`` to ``new``, with changed attributes and both point scores."""
    previous = old.selectExpr(
        "id",
        "true AS existed",
        *(f"{name} AS old_{name}" for name in (*ATTRIBUTES, "point")),
    )
    diff_exprs = ", ".join(
        f"IF(existed AND NOT {name} <=> old_{name}, '{name}', NULL)"
        for name in ATTRIBUTES
    )
    diff = new.join(previous, "id", "left").selectExpr(
        "id",
        "IF(existed, 'changed', 'added') AS change",
        f"concat_ws(',', {diff_exprs}) AS changed_fields",
        "old_point",
        "point AS new_point",
    )
    return diff.filter("change = 'added' OR changed_fields <> ''")
