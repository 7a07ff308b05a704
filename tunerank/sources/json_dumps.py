"""Parallel, order-preserving I/O for dumps of JSON objects, stored as JSON Lines or as arrays of any size.

Spark can split a text file on any delimiter, so arrays are split on closing braces into blocks of text. Running counts
of quotes and braces across blocks identify the braces that end a top-level object; the others are inside a string or
end a nested object. Only objects at block boundaries are shuffled.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunerank.operators.lineage import (
    materialize,
    materialize_counted,
    materialize_measured,
    scratch_scope,
)
from tunerank.operators.relational import broadcast_if_small
from tunerank.sources import files
from tunerank.sources.json_blocks import split_after_objects, text_blocks

# Intermediate copies of a dump are mostly text, which zstd compresses much better than the default codec.
_COMPRESSION = "zstd"

_SPLIT_KEY = ["file", "split"]
_WHITESPACE = r"[ \t\r\n]*"
_LEADING_DELIMITER = rf"IF(place = 0, r'^{_WHITESPACE}\[', r'^{_WHITESPACE},')"

# Parser state at the start of a block, and its broadcast size per block.
_STATE_COLUMNS = ["serial", "open_quotes", "open_braces"]
_STATE_BYTES = 48

# Spark's parser tolerates malformed data in the fields it reads and ignores anything after the first value. Validate
# each record with a parse that reads none of its fields and must reach a sentinel appended to the record.
_IS_ONE_OBJECT = rf"""text RLIKE r'^{_WHITESPACE}\{{' AND md5(text) <=> get(from_json(
    concat('[', text, ',{{"_end":"', md5(text), '"}}]'), 'array<struct<_end: string>>',
    map('allowSingleQuotes', 'false')), 1)._end"""


def write_json_array(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> None:
    """Write a materialized DataFrame, or selected columns, to a new file as one sorted JSON array of objects.

    Null fields are included, and NaN and infinities are written as strings. Each sorted range partition writes a part
    file. The parts are then concatenated and deleted one by one. The output file is created atomically.
    """
    spark = df.sparkSession
    parts_dir = f"{path}.{uuid.uuid4().hex}.parts"
    row_json = F.to_json(
        F.struct(*(columns or df.columns)), {"ignoreNullFields": "false"}
    )
    # Range boundaries are existing keys, so the first partition always contains the first row.
    comma = F.when(F.monotonically_increasing_id() > 0, ",").otherwise("")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, parts_dir)

    def delete_part(name: str) -> None:
        file_system.delete(hadoop_path.suffix(f"/{name}"), False)

    try:
        lines_df = (
            df.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .select(F.concat(comma, row_json))
        )
        lines_df.write.text(parts_dir, compression=files.part_compression(spark, path))
        nonempty_files = (
            status.getPath().getName()
            for status in file_system.listStatus(hadoop_path)
            if status.getLen()
        )
        parts = sorted(
            (int(name.split("-")[1]), len(name), name)
            for name in nonempty_files
            if name.startswith("part-")
        )
        files.create_text(spark, f"{parts_dir}/opening", "[\n")
        files.create_text(spark, f"{parts_dir}/closing", "]\n")
        files.concatenate(
            spark,
            parts_dir,
            ["opening", *(name for *_, name in parts), "closing"],
            path,
            delete_part,
        )
    finally:
        file_system.delete(hadoop_path, True)


def scan_json_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON objects from a file, or a directory of files in name order, adding a zero-based ``seq``.

    The format (array or JSON Lines) is detected from the first non-whitespace character. String fields accept any
    value as its JSON text; in other fields, mismatched values become null. NaN and infinities may be quoted or
    unquoted. Raises ``ValueError`` if the dump is truncated or malformed anywhere.
    """
    first_chars_df = _read_delimited(spark, path, "}").select(
        F.regexp_extract("value", r"\S", 0).alias("character")
    )
    is_array = first_chars_df.filter("character <> ''").first() == ("[",)
    parse_error = ValueError(f"{path} is not a JSON array of objects, nor JSON Lines")
    with scratch_scope(spark) as materialize_result:
        raw_df = (
            _read_array_items(spark, path, parse_error)
            if is_array
            else _read_nonblank_lines(spark, path)
        )
        parsed_df = raw_df.select(
            "seq",
            F.from_json("text", schema).alias("item"),
            F.expr(f"{_IS_ONE_OBJECT} AS is_sound"),
        )
        records_df = materialize_result(
            parsed_df.select("seq", "item.*", "is_sound"), compression=_COMPRESSION
        )
    if not records_df.filter("NOT is_sound").isEmpty():
        raise parse_error
    return records_df.drop("is_sound")


def scan_flat_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, place, values)`` for each array of scalars nested in a file's top-level array.

    Values are returned in order, as strings. Files are split on opening brackets, and a running quote count identifies
    the brackets inside strings. Raises ``ValueError`` if a file is truncated or malformed.
    """
    with scratch_scope(spark) as materialize_result:
        quote_count_sql = (
            r"""regexp_count(regexp_replace(value, r'\\.', ''), '"') AS own_quotes"""
        )
        fragments_df = _with_serial_numbers(
            _read_delimited(spark, path, "[").selectExpr("*", quote_count_sql)
        )
        fragments_df = _with_running_total(fragments_df, "own_quotes", "quotes")
        fragments_df = _with_running_total(
            fragments_df, "int((quotes - own_quotes) % 2 = 0)", "started"
        )
        # Positions -2 and -1 hold the text before and after the outer opening bracket.
        items_df = fragments_df.groupBy("file", F.expr("started - 3 AS place")).agg(
            F.expr(f"{_concat_pieces_sql('[')} AS whole")
        )
        trailing_delimiter = rf"r'{_WHITESPACE}([,\]]){_WHITESPACE}\z'"
        items_df = materialize_result(
            items_df.selectExpr(
                *(
                    "file",
                    "place",
                    f"regexp_extract(whole, {trailing_delimiter}) = ']' AS is_end",
                ),
                f"from_json('[[' || regexp_replace(whole, {trailing_delimiter}, '') || ',[]]', 'array<array<string>>') AS parsed",
                rf"""CASE place WHEN -2 THEN whole RLIKE r'^{_WHITESPACE}\z'
                                WHEN -1 THEN whole RLIKE r'^{_WHITESPACE}\]?{_WHITESPACE}\z'
                                ELSE whole RLIKE {trailing_delimiter} AND array_size(parsed) <=> 2 END AS is_sound""",
            )
        )
    is_valid_file = F.expr(
        "bool_and(is_sound) AND min(IF(is_end, place, NULL)) <=> max(place) AS is_whole"
    )
    if not items_df.groupBy("file").agg(is_valid_file).filter("NOT is_whole").isEmpty():
        raise ValueError(f"{path} is not a JSON array of arrays")
    return items_df.filter("place >= 0").selectExpr(
        "file", "place", "parsed[0] AS values"
    )


def _concat_pieces_sql(separator: str) -> str:
    """Build a SQL aggregate that concatenates fragments in their original order."""
    return f"array_join(array_sort(collect_list(struct(split, serial, value))).value, '{separator}')"


def _read_delimited(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read one ``value`` per delimited fragment, with its ``file`` and the input ``split`` that it starts in."""
    metadata_columns = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_size",
    )
    return spark.read.text(path, lineSep=separator).selectExpr(
        "value", *metadata_columns
    )


def _with_serial_numbers(df: DataFrame) -> DataFrame:
    """Add a ``serial`` column that is consecutive within each split, and materialize the result."""
    return materialize(
        df.withColumn("serial", F.monotonically_increasing_id()),
        compression=_COMPRESSION,
    )


def _read_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(seq, text)`` for each non-blank line. Only one row per split is shuffled."""
    lines_df = _with_serial_numbers(
        _read_delimited(spark, path, "\n").filter(F.col("value").rlike(r"\S"))
    )
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets_df = splits_df.selectExpr(
        *_SPLIT_KEY, "sum(size) OVER (ORDER BY file, split) - size - first AS shift"
    )
    return lines_df.join(materialize(offsets_df), _SPLIT_KEY).selectExpr(
        "serial + shift AS seq", "value AS text"
    )


def _with_running_total(df: DataFrame, value_sql: str, output_column: str) -> DataFrame:
    """Add an inclusive per-file running total of a SQL expression, without shuffling a whole file to one task."""
    totals_df = df.groupBy(_SPLIT_KEY).agg(F.expr(f"sum({value_sql}) AS own"))
    offsets_df = materialize(
        totals_df.selectExpr(
            *_SPLIT_KEY,
            "sum(own) OVER (PARTITION BY file ORDER BY split) - own AS earlier",
        )
    )
    split_cumsum = F.sum(F.expr(value_sql)).over(
        Window.partitionBy(_SPLIT_KEY).orderBy("serial")
    )
    return (
        df.join(offsets_df, _SPLIT_KEY)
        .withColumn(output_column, F.col("earlier") + split_cumsum)
        .drop("earlier")
    )


def _block_parser_states(blocks_df: DataFrame) -> DataFrame:
    """Return each block's initial ``open_quotes`` (0 or 1), ``open_braces`` and depth delta (``rise``), without text."""
    states_df = _with_running_total(
        blocks_df.drop("text"), "own_quotes", "quotes"
    ).selectExpr(
        *(
            *_SPLIT_KEY,
            "serial",
            "file_size",
            "size",
            "(quotes - own_quotes) % 2 AS open_quotes",
        ),
        "IF(open_quotes = 0, rise_from_outside, rise_from_string) AS rise",
    )
    return _with_running_total(states_df, "rise", "depth").withColumn(
        "open_braces", F.expr("depth - rise")
    )


def _read_array_items(
    spark: SparkSession, path: str, parse_error: Exception
) -> DataFrame:
    """Return ``(seq, text)`` for the objects in each file's array. Only a block's first and last parts are shuffled."""
    blocks_df = _with_serial_numbers(text_blocks(_read_delimited(spark, path, "}")))
    states_df, n_blocks = materialize_counted(_block_parser_states(blocks_df))
    # The brace appended to the last fragment is not in the file. If the sizes match, the file ends with an extra brace.
    is_balanced = F.expr("sum(rise) = -1 AND sum(size) <> file_size AS is_balanced")
    if (
        not states_df.groupBy("file", "file_size")
        .agg(is_balanced)
        .filter("NOT is_balanced")
        .isEmpty()
    ):
        raise parse_error

    def split_blocks(block_states_df: DataFrame) -> DataFrame:
        joined_df = blocks_df.join(
            broadcast_if_small(block_states_df, n_blocks * _STATE_BYTES), "serial"
        )
        return joined_df.withColumn(
            "parts", split_after_objects("text", "open_quotes", "open_braces")
        )

    boundaries_df = materialize(
        split_blocks(states_df.select(_STATE_COLUMNS)).selectExpr(
            *(
                *_SPLIT_KEY,
                *_STATE_COLUMNS,
                "size(parts) - 1 AS ends",
                "parts[0] AS head",
            ),
            "IF(size(parts) > 1, element_at(parts, -1), X'') AS tail",
        )
    )
    boundaries_df = materialize(_with_running_total(boundaries_df, "ends", "ended"))
    unpivot_sql = (
        "stack(2, ended - ends, string(head), ended, string(tail)) AS (place, value)"
    )
    boundary_items_df = (
        boundaries_df.selectExpr(*_SPLIT_KEY, "serial", unpivot_sql)
        .groupBy("file", "place")
        .agg(F.expr(f"{_concat_pieces_sql('')} AS whole"))
    )
    is_end_sql = rf"whole RLIKE IF(place = 0, {_LEADING_DELIMITER}, '^') || r'{_WHITESPACE}\]{_WHITESPACE}\}}\z' AS is_end"
    boundary_items_df = materialize(boundary_items_df.selectExpr("*", is_end_sql))

    arrays_df = boundary_items_df.groupBy("file").agg(
        F.max("place").alias("length"), F.expr("count_if(is_end) = 1 AS is_closed")
    )
    arrays_df, metrics = materialize_measured(
        arrays_df.selectExpr(
            "file", "is_closed", "sum(length) OVER (ORDER BY file) - length AS shift"
        ),
        unclosed="count_if(NOT is_closed)",
    )
    if metrics["unclosed"]:
        raise parse_error

    block_offsets_df = boundaries_df.join(arrays_df, "file").selectExpr(
        *_STATE_COLUMNS, "shift", "ended - ends AS first_place"
    )
    inner_items_df = split_blocks(block_offsets_df).selectExpr(
        "shift",
        "first_place",
        "posexplode(slice(parts, 2, greatest(size(parts) - 2, 0))) AS (at, part)",
    )
    inner_items_df = inner_items_df.selectExpr(
        "shift", "first_place + at + 1 AS place", "string(part) AS whole"
    )
    items_df = inner_items_df.union(
        boundary_items_df.filter("NOT is_end")
        .join(arrays_df, "file")
        .select(inner_items_df.columns)
    )
    text_sql = f"IF(whole RLIKE {_LEADING_DELIMITER}, regexp_replace(whole, {_LEADING_DELIMITER}, ''), '') AS text"
    return items_df.selectExpr("place + shift AS seq", text_sql)
