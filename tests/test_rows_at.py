"""Tests for exact order statistics on a table with many duplicate rows."""

import pytest

from tunerank.operators.relational import collect_rows_at
from tunerank.session import derived_session


@pytest.mark.overlap
def test_positions_count_duplicates_across_range_partitions(spark):
    session = derived_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(3000).selectExpr(
        "id % 2 AS feature", "double(IF(id % 3 = 0, 5, id % 101)) AS x"
    )
    sorted_rows = sorted(map(tuple, df.collect()))
    positions = [0, 1, 1, 1499, 1500, 2999, *range(7, 3000, 53)]
    assert collect_rows_at(df, positions) == {
        position: sorted_rows[position] for position in positions
    }
    assert collect_rows_at(df.filter("x < 0"), positions) == {}
