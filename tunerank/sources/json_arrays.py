"""Read many small files that each contain one JSON array of objects, accepting or rejecting each file as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tunerank.operators.relational import dense_ids

GOOD, BAD = "ok", "bad_file"

# Spark's parser tolerates malformed data in the fields it reads and ignores anything after the first value. Validate
# each body with a parse that reads none of its fields and must reach a sentinel appended to the body.
_PARSE_WITH_SENTINEL = """from_json(concat('[', body, ',[{"_end":"', md5(body), '"}]]'), 'array<array<struct<_end: string>>>',
                        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_IS_VALID_ARRAY = "get(get(outline, 1), 0)._end = md5(body) AND forall(get(outline, 0), item -> item IS NOT NULL)"


def read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``(path, file_id, body)`` for each file at or under ``paths``, with IDs assigned in path order.

    Spark lists empty files but returns no rows for them, so they are added back from its file listing.
    """
    raw_df = spark.read.format("binaryFile").load(paths)
    listing_df = dense_ids(_input_files(raw_df), ["path"], "file_id")
    bodies_df = raw_df.selectExpr(
        "input_file_name() AS path", "string(content) AS body"
    )
    empty_files_df = listing_df.join(
        bodies_df.select("path"), "path", "left_anti"
    ).selectExpr("*", "'' AS body")
    return listing_df.join(bodies_df, "path").unionByName(empty_files_df)


def _input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, reusing Spark's existing listing without moving it out of the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def _typed_field_sql(field: StructField) -> str:
    """Build SQL that reads a field of ``item``, or null on a type mismatch. A plain read would coerce 7 to '7'."""
    value = f"item.{field.name}"
    if isinstance(field.dataType, StringType):
        return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL) AS {field.name}"
    return f"IF(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', double({value}), NULL) AS {field.name}"


def parse_json_arrays(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Explode each file's ``body`` into one row per object, with ``item_pos``, ``status`` and the schema's fields.

    Values that do not match the declared string or numeric type become null. A body that is not a valid
    array of objects produces a single row with status ``bad_file`` and ``item_pos`` -1.
    """
    passthrough_columns = [column for column in files_df.columns if column != "body"]
    item_ddl = ", ".join(f"{name}: variant" for name in schema.names)
    flagged_df = files_df.selectExpr(
        "*", f"{_PARSE_WITH_SENTINEL} AS outline"
    ).selectExpr("*", f"({_IS_VALID_ARRAY}) IS NOT TRUE AS is_bad")
    items_sql = f"from_json(IF(is_bad, NULL, body), 'array<struct<{item_ddl}>>')"
    items_df = flagged_df.selectExpr(
        *passthrough_columns,
        "is_bad",
        f"posexplode_outer({items_sql}) AS (place, item)",
    )
    return items_df.filter("is_bad OR place IS NOT NULL").selectExpr(
        *passthrough_columns,
        "bigint(coalesce(place, -1)) AS item_pos",
        f"IF(is_bad, '{BAD}', '{GOOD}') AS status",
        *map(_typed_field_sql, schema),
    )
