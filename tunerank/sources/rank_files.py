"""Read and write ranks as JSON files of ``[value, id]`` pairs, sorted by descending value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize
from tunerank.operators.relational import dense_ids
from tunerank.sources import files
from tunerank.sources.json_dumps import scan_flat_arrays

PAIRS_PER_FILE = 100_000


def write_rank_pairs(
    ranks_df: DataFrame, output_dir: str, pairs_per_file: int = PAIRS_PER_FILE
) -> None:
    """Write ``(entity, rank_value, id)`` to a new directory, as sequential files under ``entity=<name>``."""
    # A unique tiebreaker lets the sort spread duplicate pairs across partitions, avoiding skew.
    ranks_df = materialize(ranks_df.withColumn("copy", F.monotonically_increasing_id()))
    indexed_df = dense_ids(
        ranks_df, [F.desc("rank_value"), F.desc("id"), "copy"], "place", within="entity"
    )
    pairs_df = indexed_df.selectExpr(
        "entity",
        f"format_string('%09d', place div {pairs_per_file}) AS part",
        "place",
        "concat('[', string(rank_value), ',', substring(to_json(array(id)), 2)) AS pair",
    )
    json_array = F.expr(
        "concat('[', array_join(sort_array(collect_list(struct(place, pair))).pair, ','), ']') AS value"
    )
    pairs_df.groupBy("entity", "part").agg(json_array).write.partitionBy(
        "entity", "part"
    ).text(output_dir)


def scan_rank_pairs(
    spark: SparkSession, path: str, entity: str | None = None
) -> DataFrame:
    """Read ``(entity, file_pos, rank_value, id)`` from a directory written by ``write_rank_pairs``.

    If ``entity`` is given, ``path`` is instead a single file of that entity's pairs, or a directory of such files read
    in name order. These files can be any size and are rejected if truncated or malformed.
    """
    if entity is None and any(
        name.startswith("entity=") for name in files.list_folder(spark, path)
    ):
        raw_df = spark.read.schema("value string, entity string").text(
            path, wholetext=True
        )
        pairs_df = raw_df.selectExpr(
            "coalesce(entity, '') AS entity",
            "_metadata.file_path AS file",
            "posexplode(from_json(value, 'array<array<string>>', map('mode', 'FAILFAST'))) AS (place, values)",
        )
    else:
        pairs_df = scan_flat_arrays(spark, path).withColumn(
            "entity", F.lit(entity or "")
        )
    typed_df = pairs_df.selectExpr(
        "entity", "file", "place", "double(values[0]) AS rank_value", "values[1] AS id"
    )
    indexed_df = dense_ids(typed_df, ["file", "place"], "file_pos", within="entity")
    return indexed_df.select("entity", "file_pos", "rank_value", "id")
