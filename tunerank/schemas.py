"""Column names and schemas for the catalogue tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each ranked entity to its key column in the tracks table.
ENTITY_KEYS = {"tracks": "id", "artists": "artists", "albums": "albums"}
ENTITIES = tuple(ENTITY_KEYS)
KEY_COLUMNS = tuple(ENTITY_KEYS.values())

TEXT_FIELDS = ("name", "name_artist", "name_album")
POPULARITY_COLUMNS = ("popularity", "popularity_artist", "popularity_album")
ATTRIBUTES = (
    "name",
    "artists",
    "name_artist",
    "albums",
    "name_album",
    *POPULARITY_COLUMNS,
)
CODE_COLUMNS = tuple(f"{column}_ind" for column in KEY_COLUMNS)
RANK_COLUMNS = tuple(f"page_rank_{entity}" for entity in ENTITIES)
DOCUMENT_FIELDS = ("id", *ATTRIBUTES, *CODE_COLUMNS, *RANK_COLUMNS, "point")

# Feature and label columns for the ranking model.
FEATURES = ("point", *CODE_COLUMNS)
LABEL = "_score"

_TEXT = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EDGE = {"id": _TEXT, "id_2": _TEXT, "pl_count": _DOUBLE}
_ATTRIBUTES = {
    name: _DOUBLE if name in POPULARITY_COLUMNS else _TEXT for name in ATTRIBUTES
}

TRACK_EDGE = _struct(**_EDGE, **_ATTRIBUTES)
DOCUMENT = _struct(
    id=_TEXT,
    **_ATTRIBUTES,
    **dict.fromkeys(CODE_COLUMNS, _LONG),
    **dict.fromkeys(RANK_COLUMNS, _DOUBLE),
    point=_DOUBLE,
)
JUDGEMENT = _struct(
    word=_TEXT,
    _id=_TEXT,
    query=_LONG,
    _score=_DOUBLE,
    hit_pos=_LONG,
    point=_DOUBLE,
    rank_score=_LONG,
    _source=DOCUMENT,
)
MODEL_NODE = _struct(
    tree=_LONG,
    node=_LONG,
    feature=_TEXT,
    threshold=_DOUBLE,
    left_node=_LONG,
    right_node=_LONG,
    node_value=_DOUBLE,
    weight=_DOUBLE,
)

TABLES = {
    "tracks": _struct(seq=_LONG, **_EDGE, **_ATTRIBUTES),
    "artists": _struct(seq=_LONG, **_EDGE, name=_TEXT),
    "albums": _struct(seq=_LONG, **_EDGE, name=_TEXT),
    "export_files": _struct(file_id=_LONG, entity=_TEXT, body=_TEXT),
    "track_updates": _struct(update_id=_LONG, changed_at=_TIME, **_EDGE, **_ATTRIBUTES),
    "playlist_entries": _struct(
        playlist_id=_LONG, slot=IntegerType(), track_id=_TEXT, added_at=_TIME
    ),
    "search_requests": _struct(
        request_id=_LONG, requested_at=_TIME, keywords=_TEXT, artist=_TEXT
    ),
    "saved_ranks": _struct(entity=_TEXT, rank_value=_DOUBLE, id=_TEXT),
    "saved_hits": _struct(
        seq=_LONG, word=_TEXT, _id=_TEXT, _score=_DOUBLE, _source=DOCUMENT
    ),
    "saved_model": MODEL_NODE,
}
