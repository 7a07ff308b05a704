"""Readers for the input tables in a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunerank.operators.relational import union_with_label, union_all
from tunerank.schemas import ENTITIES, JUDGEMENT, TABLES
from tunerank.sources import files
from tunerank.sources.json_dumps import scan_json_dump
from tunerank.sources.rank_files import scan_rank_pairs


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def edge_fields(entity: str) -> StructType:
    """Return the schema of an entity's records in a JSON export."""
    return StructType([field for field in TABLES[entity] if field.name != "seq"])


def read_rank_file(spark: SparkSession, data_dir: str, entity: str) -> DataFrame | None:
    """Read the ``[value, id]`` pairs from ``page_rank_<entity>.json``, or return None if the file is missing."""
    path = table_path(data_dir, f"page_rank_{entity}", "json")
    return scan_rank_pairs(spark, path, entity) if files.exists(spark, path) else None


def table_files(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths that ``read_table`` reads for a table, or an empty list if the table is missing."""
    if files.exists(spark, path := table_path(data_dir, name)):
        return [path]
    json_fallbacks = {
        "saved_ranks": [f"page_rank_{entity}" for entity in ENTITIES],
        "saved_hits": ["judgements"],
    }
    paths = (
        table_path(data_dir, file_stem, "json")
        for file_stem in json_fallbacks.get(name, [name])
    )
    return [path for path in paths if files.exists(spark, path)]


def read_judgement_file(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The judgements in ``judgements.json``, an array or JSON Lines, numbered as ``seq``; None without that file."""
    path = table_path(data_dir, "judgements", "json")
    return scan_json_dump(spark, path, JUDGEMENT) if files.exists(spark, path) else None


def _read_json_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    if name == "saved_ranks":
        rank_dfs = [
            df
            for entity in ENTITIES
            if (df := read_rank_file(spark, data_dir, entity)) is not None
        ]
        return union_all(rank_dfs) if rank_dfs else None
    if name == "saved_hits":
        return read_judgement_file(spark, data_dir)
    if name in ENTITIES and files.exists(
        spark, path := table_path(data_dir, name, "json")
    ):
        return scan_json_dump(spark, path, edge_fields(name))
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or folder with its declared schema, raising ValueError on missing columns.

    If the Parquet path does not exist, edge lists fall back to ``<name>.json``, a file or folder of JSON arrays or
    JSON Lines. Likewise, ``saved_ranks`` falls back to the rank files and ``saved_hits`` to the judgement file.
    """
    path = table_path(data_dir, name)
    if (
        not files.exists(spark, path)
        and (json_df := _read_json_table(spark, data_dir, name)) is not None
    ):
        return json_df.select(TABLES[name].names)
    df = spark.read.parquet(path)
    schema = TABLES[name]
    missing_columns = [column for column in schema.names if column not in df.columns]
    if missing_columns:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing_columns)}")
    # Convert only when needed: it rebuilds nested columns, which prevents nested schema pruning in the scan.
    return df if df.schema.simpleString() == schema.simpleString() else df.to(schema)


def read_entities(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> dict[str, DataFrame]:
    """Read each entity's edge list. JSON is parsed eagerly, so reuse the result instead of reading again."""
    return {entity: read_table(spark, data_dir, entity) for entity in entities}


def union_edge_lists(edge_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union edge lists on their common columns, labelling each row with its ``entity``."""
    return union_with_label(
        {
            entity: df.select(TABLES["artists"].names)
            for entity, df in edge_lists.items()
        }
    )


def read_edge_lists(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    return union_edge_lists(read_entities(spark, data_dir, entities))
