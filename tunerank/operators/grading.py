"""Assign relevance grades by clustering each query's hits on their point score.

In one dimension, optimal clusters are contiguous ranges of the sorted values. A query has at most ten hits, which
gives at most 56 possible splits, so an exhaustive search finds the exact k-means optimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunerank.operators.relational import position_in_group
from tunerank.operators.search import HITS_PER_QUERY

TOP_GRADE = 4
LOWEST_GRADE = 1
MIN_HITS_TO_CLUSTER = 5

# Splits whose errors are within this relative tolerance are tied, and the earliest is chosen.
TIE_TOLERANCE = 1e-9

# Per word, ``points`` are the sorted values to cluster, ``steps`` the distinct values, ``levels`` their count, and
# ``starts`` the 1-based index in ``points`` at which each distinct value begins, followed by the end index.
#
# errors[a][b - a - 1] is the squared error of the segment from starts[a] up to starts[b]. Points span many orders of
# magnitude, so for numerical stability it is computed around the segment's mean rather than from sums of squares.
_SEGMENT_ERRORS = """
    transform(sequence(0, levels - 1), a -> transform(
        transform(sequence(a + 1, levels), b -> slice(points, starts[a], starts[b] - starts[a])),
        run -> aggregate(run, 0D, (mean, x) -> mean + x / size(run),
                         mean -> aggregate(run, 0D, (error, x) -> error + (x - mean) * (x - mean)))))
"""
# Every choice of three distinct values as the lower bounds (``floors``) of segments 2, 3 and 4, earliest first,
# with its total error.
_CANDIDATE_CUTS = """
    flatten(flatten(transform(sequence(1, levels - 3), a -> transform(sequence(a + 1, levels - 2), b ->
        transform(sequence(b + 1, levels - 1), c -> struct(
            errors[0][a - 1] + errors[a][b - a - 1] + errors[b][c - b - 1] + errors[c][levels - c - 1] AS error,
            array(steps[a], steps[b], steps[c]) AS floors))))))
"""
_BEST_CUT = (
    f"filter(cuts, cut -> cut.error <= least_error * (1 + {TIE_TOLERANCE}))[0].floors"
)


def cluster_points(judgements: DataFrame, group_key: str = "word") -> DataFrame:
    """Add ``is_top`` for each word's best text match, ``list_size``, and the cluster ``segment`` of its other hits.

    ``segment`` is numbered from 1 by ascending point, and equal points share a segment. It is null for the top hit
    and for hit lists that are too short to cluster. Hits are grouped into lists by ``group_key``.
    """
    hit_fields = ", ".join(
        column for column in judgements.columns if column not in (group_key, "hit_pos")
    )
    hit_lists = judgements.groupBy(group_key).agg(
        F.expr(f"sort_array(collect_list(struct(hit_pos, {hit_fields}))) AS hits")
    )
    needs_split_search = f"levels > {TOP_GRADE}"
    for expr in (
        "sort_array(slice(hits.point, 2, size(hits))) AS points",
        "array_distinct(points) AS steps",
        "size(steps) AS levels",
        "array_append(transform(steps, x -> int(array_position(points, x))), size(points) + 1) AS starts",
        f"IF({needs_split_search}, {_SEGMENT_ERRORS}, NULL) AS errors",
        f"IF({needs_split_search}, {_CANDIDATE_CUTS}, NULL) AS cuts",
        "array_min(cuts.error) AS least_error",
        f"IF(least_error IS NULL, slice(steps, 2, levels), {_BEST_CUT}) AS floors",
    ):
        hit_lists = hit_lists.selectExpr("*", expr)
    hits = hit_lists.selectExpr(
        group_key,
        "floors",
        "size(hits) AS list_size",
        "posexplode(hits) AS (place, hit)",
    )
    segment = "1 + size(filter(floors, floor -> floor <= hit.point))"
    return hits.selectExpr(
        group_key,
        "hit.*",
        "place = 0 AS is_top",
        "list_size",
        f"IF(place > 0 AND list_size >= {MIN_HITS_TO_CLUSTER}, {segment}, NULL) AS segment",
    )


def with_grades(judgements: DataFrame, group_key: str = "word") -> DataFrame:
    """Add ``grade`` (1 to 4) and, for lists long enough to cluster, ``graded_rank_score`` (10 for the worst hit)."""
    grade = f"IF(is_top, {TOP_GRADE}, coalesce(segment, {LOWEST_GRADE})) AS grade"
    ascending_rank = position_in_group([group_key], ["grade", "_score", "hit_pos"])
    score = F.when(
        F.expr(f"list_size >= {MIN_HITS_TO_CLUSTER}"), HITS_PER_QUERY - ascending_rank
    )
    graded = cluster_points(judgements, group_key).selectExpr("*", grade)
    return graded.select(*judgements.columns, "grade", score.alias("graded_rank_score"))
