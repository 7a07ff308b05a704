"""Jobs that ingest, validate and export files."""

from pyspark.sql import DataFrame, SparkSession

from tunerank.operators.documents import filter_valid_ranks
from tunerank.operators.graph import unknown_neighbours, with_rejection_reason
from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.operators.relational import union_with_label
from tunerank.schemas import ENTITIES, TRACK_EDGE
from tunerank.sources import files
from tunerank.sources.json_arrays import BAD, GOOD, parse_json_arrays, read_whole_files
from tunerank.sources.json_dumps import scan_json_dump
from tunerank.sources.provenance import store_for
from tunerank.sources.rank_files import scan_rank_pairs, write_rank_pairs
from tunerank.sources.tables import edge_fields, read_entities, read_table, table_path


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``<folder>/<entity>/`` as ``(file_id, entity, body)`` rows, numbered in path order."""
    found_entities = [
        entity for entity in files.list_folder(spark, folder) if entity in ENTITIES
    ]
    if not found_entities:
        raise FileNotFoundError(
            f"{folder} has none of the folders {', '.join(ENTITIES)}"
        )
    raw_files = read_whole_files(
        spark, [f"{folder}/{entity}" for entity in found_entities]
    )
    return raw_files.selectExpr(
        "file_id", "split_part(path, '/', -2) AS entity", "body"
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse export files into materialized edge rows. Each malformed file yields one row with status ``bad_file``."""
    parsed = parse_json_arrays(exports, TRACK_EDGE)
    return materialize(
        parsed.select("file_id", "item_pos", "entity", "status", *TRACK_EDGE.names)
    )


def split_exports_by_entity(
    exports: DataFrame, parsed: DataFrame
) -> dict[str, DataFrame]:
    """Return the parsed rows keyed by entity, plus the malformed files and their raw text under ``quarantine``."""
    valid_rows = parsed.filter(f"status = '{GOOD}'")
    tables = {
        entity: valid_rows.filter(f"entity = '{entity}'").select(
            "file_id", "item_pos", *edge_fields(entity).names
        )
        for entity in ENTITIES
    }
    return {
        **tables,
        "quarantine": exports.join(
            parsed.filter(f"status = '{BAD}'"), "file_id", "left_semi"
        ),
    }


def load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON edge-list files into one table per entity, and quarantine malformed files.

    Reads the ``export_files`` table (one row per file) if it exists, otherwise the files in ``<data_dir>/<entity>/``.
    """
    if files.exists(spark, table_path(data_dir, "export_files")):
        exports = read_table(spark, data_dir, "export_files")
    else:
        exports = read_export_folder(spark, data_dir)
    store = store_for(spark, data_dir, output_dir, "export_files")
    parsed = parse_exports(exports)
    for name, table in split_exports_by_entity(exports, parsed).items():
        store.write(name, table)
    return parsed


def load_edge_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each ``<entity>.json`` (a JSON array of any size or JSON Lines), preserving all rows and their order.

    The tables are committed together as the ``edge_lists`` output, which other jobs use as their data directory.
    Nothing is committed if any dump is truncated or malformed.
    """
    paths = {entity: table_path(data_dir, entity, "json") for entity in ENTITIES}
    with scratch_scope(spark), store_for(
        spark, data_dir, output_dir, *ENTITIES
    ).new_version("edge_lists") as folder:
        for entity, path in paths.items():
            scan_json_dump(spark, path, edge_fields(entity)).write.parquet(
                table_path(folder, entity)
            )
    return union_with_label(read_entities(spark, folder)).withColumnRenamed(
        "seq", "item_pos"
    )


def validate_edge_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each edge list into valid and quarantined rows, write both, and return the rejection reasons."""
    store = store_for(spark, data_dir, output_dir, *ENTITIES)
    rejected = {}
    tables = {entity: read_table(spark, data_dir, entity) for entity in ENTITIES}
    unknown_ids = unknown_neighbours(union_with_label(tables))
    for entity, table in tables.items():
        validated = with_rejection_reason(
            union_with_label({entity: table}), unknown_ids
        ).drop("entity")
        store.write(
            f"edges_{entity}", validated.filter("reason IS NULL").drop("reason")
        )
        quarantined = store.write(
            f"quarantine_{entity}", validated.filter("reason IS NOT NULL")
        )
        rejected[entity] = quarantined.select("seq", "reason")
    return union_with_label(rejected)


def rank_files_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the saved ranks as sorted JSON files of ``[value, id]`` pairs and read them back."""
    with store_for(spark, data_dir, output_dir, "saved_ranks").new_version(
        "rank_files"
    ) as folder:
        write_rank_pairs(
            filter_valid_ranks(read_table(spark, data_dir, "saved_ranks")), folder
        )
    return scan_rank_pairs(spark, folder)


JOBS = (load_export_files, load_edge_dumps, validate_edge_rows, rank_files_round_trip)
