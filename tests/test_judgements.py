"""Tests for grading and sampling judgement lists."""

from hashlib import md5
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pytest

from tests.brute_force import segments
from tests.support import collect_by_key
from tunerank.operators.grading import cluster_points, with_grades
from tunerank.operators.relational import create_small_df
from tunerank.operators.sampling import (
    draw_queries,
    select_head_and_tail_hits,
    stable_split,
    train_test_split,
)


def make_judgements_df(spark, points_by_query: dict[str, list[float]]):
    """Build a DataFrame of hits with the given point scores, in descending text score order per query."""
    rows = [
        (query, f"t{position}", 20.0 - position, position, float(point))
        for query, points in points_by_query.items()
        for position, point in enumerate(points)
    ]
    return create_small_df(
        spark,
        rows,
        "word string, _id string, _score double, hit_pos bigint, point double",
    )


def test_grades_match_hand_computed_values(spark):
    graded_df = with_grades(
        make_judgements_df(
            spark, {"long": [5, 1, 2, 10, 11, 50, 100], "short": [1, 9, 8, 7]}
        )
    )
    rows = graded_df.orderBy("word", "hit_pos").collect()
    assert [row.grade for row in rows] == [4, 1, 1, 2, 2, 3, 4] + [4, 1, 1, 1]
    assert [row.graded_rank_score for row in rows] == [4, 9, 10, 7, 8, 6, 5] + [
        None
    ] * 4


def test_clusters_are_optimal(spark):
    rng = Random(11)
    samplers = (
        lambda: rng.randint(1, 7),
        lambda: rng.randint(1, 9) / 10,
        lambda: 10 ** rng.uniform(-12, 6),
        lambda: 1e8 + rng.random(),
    )
    points_by_query = {
        f"w{i}": [samplers[i % 4]() for _ in range(rng.randint(1, 10))]
        for i in range(400)
    }
    expected = {
        (query, position): segment
        for query, points in points_by_query.items()
        for position, segment in enumerate(
            [None, *segments(points[1:])] if len(points) >= 5 else [None] * len(points)
        )
    }
    assert (
        collect_by_key(
            cluster_points(make_judgements_df(spark, points_by_query)),
            "word",
            "hit_pos",
            "segment",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("length", "kept"),
    [(5, [0, 1, 2, 3, 4]), (6, [0, 1, 2, 3, 3, 4, 5]), (10, [0, 1, 2, 3, 7, 8, 9])],
)
def test_selects_head_and_tail_hits(spark, length, kept):
    selected_df = select_head_and_tail_hits(
        make_judgements_df(spark, {"word": [1] * length})
    )
    assert sorted(row.list_pos for row in selected_df.collect()) == kept


def test_query_sampling_keeps_all_hits_per_query(spark):
    points_by_query = {f"w{i}": [1] * (1 + i % 4) for i in range(20)}
    hit_counts = (
        draw_queries(make_judgements_df(spark, points_by_query), n=6)
        .groupBy("sample_pos", "word")
        .count()
        .collect()
    )
    assert sorted(row.sample_pos for row in hit_counts) == list(range(6))
    assert all(row["count"] == len(points_by_query[row.word]) for row in hit_counts)


def test_split_has_exact_size_and_is_independent_of_partitioning(spark):
    df = make_judgements_df(spark, {f"w{i}": [1] * 5 for i in range(3)})
    assignments = collect_by_key(train_test_split(df), "word", "_id", "is_test")
    assert sum(assignments.values()) == 3
    assert (
        collect_by_key(
            train_test_split(df.repartition(4, "_score")), "word", "_id", "is_test"
        )
        == assignments
    )


def test_stable_split_preserves_assignments_on_subset(spark):
    df = make_judgements_df(spark, {f"w{i}": [1] * 10 for i in range(200)})
    assignments = collect_by_key(stable_split(df), "word", "_id", "is_test")
    assert sum(assignments.values()) / len(assignments) == pytest.approx(0.2, abs=0.03)
    assert (
        collect_by_key(
            stable_split(df.filter("hit_pos < 3")), "word", "_id", "is_test"
        ).items()
        <= assignments.items()
    )


@pytest.mark.overlap
def test_split_selects_smallest_hashes_without_storing_them(spark):
    split_df = train_test_split(
        spark.range(30_001, numPartitions=2).selectExpr("string(id div 7) AS word"),
        ["word"],
    )
    sorted_keys = sorted(
        (str(i // 7) for i in range(30_001)),
        key=lambda word: md5(f"123:{word}".encode()).digest(),
    )
    assert sorted(row.word for row in split_df.filter("is_test").collect()) == sorted(
        sorted_keys[:6001]
    )
    assert split_df.count() == len(sorted_keys)
    assert sum(
        Path(urlsplit(file).path).stat().st_size for file in split_df.inputFiles()
    ) < 5 * len(sorted_keys)
