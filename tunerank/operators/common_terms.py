"""Exact search results without joining every query to every text that shares a common term.

Joining on the term is quadratic, because a common term occurs in a fixed fraction of both queries and texts.
Instead, queries and texts are grouped by ``path``, a sorted list of terms that all members contain. Paths start
with one term. A small group is cross joined. In a skewed group, the texts that share only the path with a query
are equivalent for that query, so a few representatives can replace them: the top ``k`` for ranking, or one
aggregate row for counting. Pairs that share more terms are handled in the groups whose path is one term longer,
which are far smaller. The rows generated per query or text therefore depend on its length, not on the table sizes.

For ranking, terms are sorted rarest first, and each query has a score threshold, ``floor``, that ``k`` texts are
known to reach. A query is pruned from groups in which it cannot reach its threshold, and pairs below the threshold
are dropped before the shuffle.

Each group member has ``values``, one per path term, and ``rest``, the ``(term, value)`` pairs of its terms that
sort after the path. In a joined pair, the text's columns are renamed to ``text_values`` and ``text_rest``.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunerank.functions.scores import SCORE_STEPS_PER_UNIT, rounded_score
from tunerank.functions.sql import parse_expressions
from tunerank.operators.lineage import materialize, materialize_measured
from tunerank.operators.long_texts import merge_max_scores, merge_long_text_scores
from tunerank.operators.posting_runs import count_matches_by_runs
from tunerank.operators.relational import (
    broadcast_if_small,
    estimate_task_count,
    top_k,
    union_all,
)
from tunerank.operators.tiles import TILE_SIDE, TiledJoin, count_rows_per_join_key

# A member's ``rest`` is copied into each of its groups, which is quadratic in its length. Above this limit, top hits
# are found from essential terms instead, and matches are counted from posting runs.
MAX_TERMS = 500

Refiner = Callable[[DataFrame], DataFrame | None]

_SHARES_MORE = "size(rest) > 0 AND size(text_rest) > 0 AND arrays_overlap(rest.term, text_rest.term)"
_SCORE_BEYOND_PATH = f"""
    IF({_SHARES_MORE},
       aggregate(map_values(map_zip_with(map_from_entries(rest), map_from_entries(text_rest),
                                         (term, asked, posting) -> asked.repeats * posting.weight)),
                 0D, (total, part) -> total + coalesce(part, 0D)),
       0D)
"""

# Upper bound on a query's score in a group or its subgroups, with a tolerance for floating-point summation order.
_CEILING = "aggregate(concat(values.ceiling, rest.value.ceiling), 0D, (total, part) -> total + part) * (1 + 1e-12)"

# Estimated broadcast size of one group's row counts, per path term.
_GROUP_BYTES = 64


def _compute_term_bounds(postings: DataFrame, k: int) -> DataFrame:
    """Return each term's ``code``, which sorts rare terms first, its ``top_weight``, and its lower bound ``sure``.

    ``k`` texts of one field contain the term with a weight of at least ``sure.weight``. Those that may round to the
    same score have ids up to ``sure.last_id``. ``sure`` is null if no field has ``k`` postings for the term.
    """
    top_postings = top_k(
        postings.select("term", "field", "weight", "id"),
        ["term", "field"],
        [F.desc("weight"), "id"],
        k,
    )
    top_postings = top_postings.withColumn(
        "lowest", F.min("weight").over(Window.partitionBy("term", "field"))
    )
    last_id = (
        f"max(IF(weight <= lowest + {2 / SCORE_STEPS_PER_UNIT}D, id, NULL)) AS last_id"
    )
    lower_bound = F.expr(
        f"IF(count(*) = {k}, struct(min(weight) AS weight, {last_id}), NULL) AS sure"
    )
    field_bounds = top_postings.groupBy("term", "field").agg(
        F.max("weight").alias("weight"), lower_bound
    )
    bounds = field_bounds.groupBy("term").agg(
        F.max("weight").alias("top_weight"), F.max("sure").alias("sure")
    )
    posting_counts = postings.groupBy("term").agg(F.count("*").alias("holders"))
    code = (
        "shiftleft(bigint(log2(holders)), 56) + monotonically_increasing_id() AS code"
    )
    return materialize(
        bounds.join(posting_counts, "term").selectExpr(
            "term", code, "top_weight", "sure"
        )
    )


def _encode_terms_with_bounds(
    terms: DataFrame, postings: DataFrame, bounds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Encode the terms of both tables. Query terms also get a score upper bound ``ceiling`` and threshold ``bar``."""
    lower_bound = rounded_score(F.expr("coalesce(repeats * sure.weight, -1D)")).alias(
        "floor"
    )
    threshold = F.struct(lower_bound, "sure.last_id").alias("bar")
    upper_bound = F.expr("repeats * top_weight AS ceiling")
    code = F.col("code").alias("term")
    return (
        terms.join(bounds, "term").select(
            "search", code, "repeats", upper_bound, threshold
        ),
        postings.join(bounds, "term").select("field", code, "id", "tf", "weight"),
    )


def _decode_terms(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Replace term codes with the original terms and materialize the result."""
    return materialize(
        rows.withColumnRenamed("term", "code").join(bounds, "code").select(rows.columns)
    )


def _build_root_members(
    rows: DataFrame, keys: list[str], value_expr: str, *agg_exprs: str
) -> tuple[DataFrame, DataFrame | None]:
    """Collect each key's terms into a member with an empty path.

    Returns the members within ``MAX_TERMS`` and the oversized ones, or None for the latter if there are none.
    """
    rest_expr = f"sort_array(collect_list(struct(term, {value_expr} AS value))) AS rest"
    grouped = (
        rows.repartition(*keys)
        .groupBy(*keys)
        .agg(*parse_expressions([rest_expr, *agg_exprs]))
    )
    materialized, metrics = materialize_measured(
        grouped, too_long=f"count_if(size(rest) > {MAX_TERMS})"
    )
    members = materialized.selectExpr(
        "*", "slice(rest, 1, 0).term AS path", "slice(rest, 1, 0).value AS values"
    )
    is_within_limit = F.size("rest") <= MAX_TERMS
    return members.filter(is_within_limit), (
        members.filter(~is_within_limit) if metrics["too_long"] else None
    )


def _prepare_join_sides(
    terms: DataFrame,
    postings: DataFrame,
    text_keys: list[str],
    text_value_expr: str,
    query_value_expr: str = "struct(repeats)",
    query_agg_exprs: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Return the queries and texts to refine, plus the join inputs for pairs in which either side is oversized.

    Those inputs have one row per term, with the query's ``repeats`` or the text's ``posting``.
    """
    queries, long_queries = _build_root_members(
        terms, ["search"], query_value_expr, *query_agg_exprs
    )
    texts, long_texts = _build_root_members(postings, text_keys, text_value_expr)
    posting_exprs = [*text_keys, "inline(rest) AS (term, posting)"]
    oversized_sides = []
    if long_queries is not None:
        long_query_terms = long_queries.selectExpr("search", "inline(rest)").select(
            "search", "term", "value.repeats"
        )
        oversized_sides.append((long_query_terms, texts.selectExpr(posting_exprs)))
    if long_texts is not None:
        oversized_sides.append(
            (
                terms.select("search", "term", "repeats"),
                long_texts.selectExpr(posting_exprs),
            )
        )
    return queries, texts, oversized_sides


def _extend_paths(members: DataFrame) -> DataFrame:
    """Explode each member into one row per term in ``rest``, appending that term to the path."""
    passthrough_columns = [
        column
        for column in members.columns
        if column not in ("path", "values", "rest", "crowded")
    ]
    return members.selectExpr("*", "posexplode(rest) AS (skipped, next)").selectExpr(
        *passthrough_columns,
        "concat(path, array(next.term)) AS path",
        "concat(values, array(next.value)) AS values",
        "slice(rest, skipped + 2, size(rest)) AS rest",
    )


def _flag_skewed_members(
    members: DataFrame, sizes: DataFrame, condition: str
) -> tuple[DataFrame, bool]:
    """Add the skew flag ``crowded`` to members of two-sided groups, and report if any flagged one can be extended."""
    flagged = members.join(sizes, "path").selectExpr(
        *members.columns, f"{condition} AS crowded"
    )
    materialized, metrics = materialize_measured(
        flagged, deeper="count_if(crowded AND size(rest) > 0)"
    )
    return materialized, metrics["deeper"] > 0


def _rename_text_columns(texts: DataFrame) -> DataFrame:
    return texts.withColumnsRenamed({"values": "text_values", "rest": "text_rest"})


def _join_within_groups(
    queries: DataFrame, texts: DataFrame, busy: DataFrame, num_partitions: int
) -> DataFrame:
    """Join queries to texts on the path, excluding the skewed groups in ``busy``.

    The path's last term is the first join key because it sorts much faster.
    """
    join_keys = ["last_term", "path"]
    queries, texts = (
        df.join(busy, "path", "left_anti")
        .withColumn("last_term", F.element_at("path", -1))
        .repartition(num_partitions, *join_keys)
        for df in (queries, texts)
    )
    return queries.join(_rename_text_columns(texts).hint("merge"), join_keys).drop(
        "last_term"
    )


def _iter_candidate_pairs(
    queries: DataFrame,
    texts: DataFrame,
    build_representatives: Callable[[DataFrame], DataFrame],
    fanout: float,
    unsettled: Refiner = lambda queries: queries,
    prune_queries: Callable[[DataFrame], DataFrame] = lambda queries: queries,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield DataFrames of query-text pairs, each with its path length. Representatives have a null ``text_rest``.

    A member is flagged as skewed when joining it to the whole other side would cost more than extending its path
    might. This keeps a long text from being expanded into all subsets of its terms. Only the skewed queries that
    ``unsettled`` returns advance to the next depth; None stops the iteration. Only the queries that ``prune_queries``
    returns enter a group. Most groups are too small for representatives or tiling and are shuffled only once.
    """
    is_skewed = f"(least(left_rows, right_rows) > {fanout} OR double(left_rows) * right_rows > {TILE_SIDE**2})"
    unskewed_rows = (
        f"coalesce(sum(IF({is_skewed}, 0, (left_rows + 1D) * (right_rows + 1D))), 0)"
    )
    for depth in count(1):
        queries = prune_queries(_extend_paths(queries))
        texts = _extend_paths(texts)
        sizes = count_rows_per_join_key(queries, texts, ["path"])
        sizes, metrics = materialize_measured(
            sizes, busy=f"count_if({is_skewed})", plain_rows=unskewed_rows
        )
        sizes = broadcast_if_small(
            sizes.filter(is_skewed), metrics["busy"] * depth * _GROUP_BYTES
        )
        if metrics["plain_rows"] or not metrics["busy"]:
            yield depth, _join_within_groups(
                queries,
                texts,
                sizes,
                estimate_task_count(sizes.sparkSession, metrics["plain_rows"]),
            )
        if not metrics["busy"]:
            return

        extension_cost = f"{fanout} + pow(size(rest), {depth + 1})"
        queries, can_extend_queries = _flag_skewed_members(
            queries, sizes, f"right_rows > {extension_cost}"
        )
        texts, can_extend_texts = _flag_skewed_members(
            texts, sizes, f"left_rows > {extension_cost}"
        )

        # A pair is deferred to the representatives and deeper groups only if both its query and its text are skewed.
        direct_texts = texts.withColumn(
            "crowded", F.expr("explode(IF(crowded, array(false), array(false, true)))")
        )
        representatives = materialize(
            build_representatives(texts.filter("crowded").drop("rest", "crowded"))
        )
        text_side = direct_texts.unionByName(
            representatives.selectExpr("*", "true AS crowded"), allowMissingColumns=True
        )
        yield depth, TiledJoin(
            queries, _rename_text_columns(text_side), ["path", "crowded"]
        ).rows()

        if (
            not (can_extend_queries and can_extend_texts)
            or (queries := unsettled(queries.filter("crowded"))) is None
        ):
            return
        texts = texts.filter("crowded")


def _build_champion_lists(texts: DataFrame, k: int) -> DataFrame:
    """Return the texts in each group that can reach a query's top ``k`` on the path terms alone.

    Texts of one field with the same term frequencies differ only in length, and every query scores the shorter
    higher. A text is pruned once ``k`` of the same length have smaller ids, or ``k`` outscore it by more than the
    rounding tolerance.
    """
    path_score = f"aggregate(values.weight, 0D, (total, weight) -> total + weight) * {SCORE_STEPS_PER_UNIT}D AS strength"
    scored = texts.selectExpr(
        "*", "IF(size(path) > 1, values.tf, NULL) AS frequencies", path_score
    )
    group_keys = ["path", "field", "frequencies"]
    top_per_length = top_k(scored, [*group_keys, "strength"], ["id"], k)
    higher_score_window = (
        Window.partitionBy(*group_keys)
        .orderBy(F.desc("strength"))
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    candidates = top_per_length.withColumn(
        "beaten_by", F.count("*").over(higher_score_window)
    ).filter(f"beaten_by < {k}")
    return candidates.select(texts.columns)


def find_top_k_candidates(
    terms: DataFrame,
    postings: DataFrame,
    k: int,
    fanout: float,
    unsettled: Callable[
        [DataFrame, list[DataFrame]], DataFrame | None
    ] = lambda queries, scores: queries,
) -> DataFrame:
    """Return ``(search, id, _score)`` for a few candidates per search, including its top ``k`` with exact scores.

    A pair is scored on the path and the shared terms after it. This never overestimates the score, and it is exact
    in the one group whose path skips none of the shared terms. ``unsettled`` receives the scores so far and may
    stop the search early; see ``EarlyStop``.
    """
    bounds = _compute_term_bounds(postings, k)
    terms, postings = _encode_terms_with_bounds(terms, postings, bounds)
    threshold_exprs = "max(bar).floor AS floor", "max(bar).last_id AS last_id"
    queries, texts, oversized_sides = _prepare_join_sides(
        terms,
        postings,
        ["id", "field"],
        "struct(tf, weight)",
        "struct(repeats, ceiling)",
        threshold_exprs,
    )
    partial_scores = []
    candidate_pairs = _iter_candidate_pairs(
        queries,
        texts,
        lambda skewed_texts: _build_champion_lists(skewed_texts, k),
        fanout,
        lambda skewed_queries: unsettled(skewed_queries, partial_scores),
        lambda members: members.filter(
            rounded_score(F.expr(_CEILING)) >= F.col("floor")
        ),
    )
    min_score = F.expr(f"floor + IF(id > last_id, {0.5 / SCORE_STEPS_PER_UNIT}D, 0D)")
    for depth, pairs in candidate_pairs:
        path_scores = (
            f"values[{i}].repeats * text_values[{i}].weight" for i in range(depth)
        )
        scored = pairs.withColumn(
            "score", F.expr(" + ".join([*path_scores, _SCORE_BEYOND_PATH]))
        )
        partial_scores.append(
            scored.filter(rounded_score(F.col("score")) >= min_score).select(
                "search", "id", "score"
            )
        )
    sides = [
        (query_df, text_df.select("field", "term", "id", "posting.weight"))
        for query_df, text_df in oversized_sides
    ]
    sides = [
        (_decode_terms(query_df, bounds), _decode_terms(text_df, bounds))
        for query_df, text_df in sides
    ]
    if sides:
        return merge_long_text_scores(partial_scores, sides, k, fanout)
    # Each search has few candidates, so one shuffle serves both the score merge and the top-k selection.
    return merge_max_scores([union_all(partial_scores).repartition("search")])


class EarlyStop:
    """Stops refinement once at most a fraction ``error`` of all hits can score below their query's true last hit.

    A query is pruned from a group once its terms there, each at its maximum weight, cannot outscore its ``k``-th hit.
    This loses only ties. The search stops once the unresolved queries account for at most ``error`` of the hits.
    ``queries`` has the ``search`` of every query, so a search with several spellings is counted once per spelling.

    Afterwards ``unfinished`` holds every ``search`` whose scores may be too low, or is None if nothing stopped early.
    """

    def __init__(self, queries: DataFrame, k: int, error: float):
        self._k, self._error = k, error
        self._searches = queries.groupBy("search").agg(F.count("*").alias("spellings"))
        self.unfinished: DataFrame | None = None

    def __call__(self, queries: DataFrame, scores: list[DataFrame]) -> DataFrame | None:
        """Return unresolved members, or None to stop. Replaces ``scores`` in place with the materialized top ``k``."""
        top_hits = materialize(
            top_k(
                merge_max_scores(scores), ["search"], [F.desc("_score"), "id"], self._k
            )
        )
        scores[:] = [top_hits.withColumnRenamed("_score", "score")]
        hit_stats = top_hits.groupBy("search").agg(
            F.count("*").alias("hits"), F.min("_score").alias("last")
        )
        hit_stats, metrics = materialize_measured(
            hit_stats.join(self._searches, "search"), hits="sum(hits * spellings)"
        )

        queries = queries.filter("size(rest) > 0")
        if self.unfinished is None:
            self.unfinished = materialize(queries.select("search").distinct())
        is_unresolved = (F.col("hits") < self._k) | (
            rounded_score(F.expr(_CEILING)) > F.col("last")
        )
        unresolved = queries.join(hit_stats, "search").filter(is_unresolved)
        unresolved = materialize(unresolved.select(*queries.columns, "spellings"))
        (hits_at_risk,) = (
            unresolved.select("search", "spellings")
            .distinct()
            .agg(F.sum("spellings") * self._k)
            .first()
        )
        return (
            unresolved.drop("spellings")
            if hits_at_risk and hits_at_risk > self._error * metrics["hits"]
            else None
        )


def count_matching_documents(
    terms: DataFrame, postings: DataFrame, fanout: float
) -> DataFrame:
    """Return ``(search, match_count)``, the exact number of documents that share a term with each search.

    A document is counted in the group of its last shared term. A skewed group counts all its documents and its
    subgroups subtract those that share a later term, so the sign alternates with depth (inclusion-exclusion).
    """
    queries, texts, oversized_sides = _prepare_join_sides(
        terms, postings.select("id", "term").distinct(), ["id"], "true"
    )

    def count_documents_per_path(skewed_texts: DataFrame) -> DataFrame:
        return skewed_texts.groupBy("path").agg(F.count("*").alias("documents"))

    partial_counts = [
        count_matches_by_runs(*sides).withColumnRenamed("match_count", "share")
        for sides in oversized_sides
    ]
    for depth, pairs in _iter_candidate_pairs(
        queries,
        texts.selectExpr("*", "1L AS documents"),
        count_documents_per_path,
        fanout,
    ):
        signed_count = f"{(-1) ** (depth - 1)} * documents AS share"
        partial_counts.append(
            pairs.filter(f"({_SHARES_MORE}) IS NOT TRUE").selectExpr(
                "search", signed_count
            )
        )
    return (
        union_all(partial_counts)
        .groupBy("search")
        .agg(F.sum("share").alias("match_count"))
    )
